"""URL verdicts against trying every rule on every URL."""

import xxhash
from tablelab.llm import url_rules

RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("bücher.com", "/ä", "block"),
]
# Made-up URLs with odd forms.
URLS = [
    None, "", "no scheme", "http://", "http://org", "http://org/", "http://EXAMPLE.org/es/x?y=/",
    "https://a.b.example.org/en/123#top", "http://notexample.org/es/1", "http://x.com/fr",
    "http://x.com/fr/", "http://x.com/de/a://b.org/", "http://x.com?u=/de/", "a://b://c.org/",
    "http://.org/", "http://org./", "http://bücher.com/äx", "http://x.com/DE/", "http://XⰯ.org/", "x\n://com/de/\n1",
    "http://" + "a." * 300 + "com/de/" + "b" * 5000,
]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = rest[:cut].translate(LOWER), rest[cut:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [
        (len(h + p), h + p, v)
        for h, p, v in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_the_longest_fitting_rule_decides(spark):
    pages = spark.createDataFrame(
        [(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string"
    )
    got = url_rules.judge_urls(pages, RULES)
    assert {tuple(r) for r in got.collect()} == {(i, *brute(u)) for i, u in enumerate(URLS)}


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert url_rules.judge_urls(pages.limit(0), RULES).count() == 0
    assert url_rules.judge_urls(pages, [], otherwise="block").first().verdict == "block"


def test_equal_digests_are_told_apart_by_the_stored_strings(tmp_path, monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda _: 9)
    path = tmp_path / "rules"
    path.write_bytes(url_rules.pack_rules(RULES))
    listed = url_rules.RuleFile(str(path))
    found = listed.find([b"com/de/", b"com/xx/", b"org/"])
    assert [i >= 0 and listed.rule(i) for i in found] == [b"com/de/", False, b"org/"]
