"""Main texts of web pages. All pages, sites and texts are made up for these tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from html import unescape

import pyarrow.parquet as pq
import pytest
from tablelab.llm import queries
from tablelab.llm.markup import Page
from tablelab.llm.site_style import main_texts, page_text, style_places, unimportant_places

SCHEMA = "page_id long, url string, html string, text string, host string"


def texts_of(spark, rows):
    table = spark.createDataFrame([(*r, "other", None) for r in rows], SCHEMA).repartition(3)
    return [tuple(r) for r in main_texts(table).orderBy("page_id", "text").collect()]


def unnamed_page(i, rng):
    """A page whose boxes have no telling tags, names or roles."""
    words = " ".join(rng.choice(["red", "green", "blue", "grey"]) + str(rng.randint(0, 99)) for _ in range(9))
    menu = "".join(f"<div><a href='/{w}'>{w}</a></div>" for w in ("Start", "Shop", "Contact"))
    return (
        f"<body><div class=x1>{menu}</div><div class=x2><div>Title {i}</div><div>{words}</div></div>"
        f"<div class=x3>Made by {rng.choice(['A', 'B'])}</div></body>",
        f"Title {i}\n{words}",
    )


def test_boxes_that_a_site_repeats_go(spark):
    rng = random.Random(1)
    pages = [unnamed_page(i, rng) for i in range(40)]
    rows = [(i, f"http://Site.example/{i}", html) for i, (html, _) in enumerate(pages)]
    # Copies of one page don't make its text common, and other hosts aren't judged by this one.
    rows += [(100 + i, f"http://site.example/copy{i}", pages[0][0]) for i in range(60)]
    rows += [(200, "http://other.example/", pages[0][0]), (201, None, pages[0][0])]
    got = texts_of(spark, rows)
    assert got[:40] == [(i, rows[i][1], text) for i, (_, text) in enumerate(pages)]
    assert {t for *_, t in got[40:100]} == {pages[0][1]}
    whole = f"Start\nShop\nContact\n{pages[0][1]}\n"
    assert all(t.startswith(whole) for *_, t in got[100:])


def test_importance_is_the_entropy_of_a_place(spark):
    rng = random.Random(2)
    pages = {unnamed_page(i % 30, rng)[0] for i in range(50)}
    table = spark.createDataFrame([("h", p) for p in pages] * 2, "host string, html string").repartition(4)
    places = style_places(table)
    contents = defaultdict(Counter)
    for html in pages:
        for place, content in Page(html).places("h"):
            contents[place][content] += 1
    want = set()
    for place, counts in contents.items():
        m = sum(counts.values())
        entropy = -sum(n / m * math.log(n / m) for n in counts.values())
        if m >= 5 and entropy / math.log(m) < 0.4:
            want.add(place)
    assert want
    assert {r.place % 2**64 for r in unimportant_places(places, 0.4, 5).collect()} == want


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("plain &lt;b&gt; &amp text", "plain <b> & text"),
        ("<p>a<b>b</b>c <i> d</i>\n\te<p>f<br>g</p>h", "abc d e\nf g\nh"),
        ("<article><p><b>one<br><p>two</article><footer>x", "one\ntwo"),
        ("<nav>x<ul><li>y</ul></nav>a<!-- <p>b --><script>'</p>'</script>c", "ac"),
        ("<header><h1>Site</h1></header><article><header><h1>T</h1></header>a</article>", "T\na"),
        ("<div class='cookie-notice'>x</div><div class=has-sidebar>a<div id=sidebar>y</div></div>", "a"),
        ("<form><article>a</article><input><button>go</button></form><form>mail</form>", "a"),
        ("<article>a<section id=comments><article>me too</article></section></article>", "a"),
        ("<p>a <span class=ad>x <span>y</span> z</span> b</p>", "a b"),
        ("<table><tr><td>1<td>2<tr><td>3<table><tr><td>4</table></table>5", "1\n2\n3\n4\n5"),
        ("<ul><li>1<ul><li>2</ul><li>3</ul><a title='a > b'>c</a> 5 <6 <", "1\n2\n3\nc 5 <6 <"),
        ("<p title=\"cut>a</p>b", "a\nb"),
        ("<div role=navigation>x</div><div role=main>a</div><SCRIPT>x</script >", "a"),
        ("a<style>cut", "a"),
        ("a<!-- cut", "a"),
        ("a</p></div></article>b\x00&#x1F642;", "a\nb\x00🙂"),
    ],
)
def test_reading_of_pages(html, text):
    assert page_text(html, "h", set()) == text


def test_prose_of_marked_articles_stays_though_all_pages_have_it(spark):
    page = "<body><div>menu</div><article><div>Share this</div><p>{}</p><p>Same on all pages.</p></article>"
    rows = [(i, "http://h.example/", page.format(f"Text {i}")) for i in range(20)]
    assert [t for *_, t in texts_of(spark, rows)] == [f"Text {i}\nSame on all pages." for i in range(20)]


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "http://a.example", None), (1, "no host", "<p>x"), (1, "no host", "<p>x")]
    rows += [(2, "http://a.example", "<p>" + "word " * 2_000_000)]
    got = texts_of(spark, rows)
    assert got[:4] == [(None, None, ""), (1, "http://a.example", ""), (1, "no host", "x"), (1, "no host", "x")]
    assert len(got[4][2]) == 9_999_999
    assert main_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pages_query(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "pages.parquet")).to_pylist()
    want = []
    for r in rows:
        article = re.search("(?s)<article>(.*?)</article>", r["html"])[1]
        blocks = (" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        text = "\n".join(filter(None, blocks))
        want.append((r["page_id"], r["url"], text, len(text)))
    assert sorted(map(tuple, queries.page_texts(spark, sf001).collect())) == sorted(want)
