"""License notices against comparing the shingles of every document and notice in Python."""

import random
import re

from tablelab.llm.licenses import NOTICES, license_notices, needed_places

SCHEMA = "doc_id long, text string, keys string"


def shingles(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute(rows, notices):
    found = set()
    known = []
    for name, notice in notices:
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", notice.lower())
        needed = [{tuple(words[k : k + 5]) for k in group} for group in needed_places(name, notice)]
        known.append((name, notice, shingles(notice), needed))
    for i, text, _ in rows:
        there, matches = shingles(text), []
        for name, notice, asked, needed in known:
            share = len(asked & there) / len(asked) if asked else 0
            if share >= 0.8 and all(group & there for group in needed):
                matches.append((asked & there, share, name, notice))
        for same, share, name, notice in matches:
            if not any(same <= s and (len(s), o) > (len(same), share) for s, o, _, _ in matches):
                found.add((i, name, notice, round(share, 9)))
    return found


def made_up_rows():
    """Filler text with whole, edited and cut notices in it."""
    rng = random.Random(11)
    filler = "some other words of a text that is licensed under nothing at all but goes on".split()
    rows = [(900, None, None), (901, "", None), (902, "MIT License", None), (903, "Released under the MIT License", None),
            (904, "été " * 50_000 + NOTICES[3][1], None), (905, "\n".join(n for _, n in NOTICES).upper(), None)]
    for i in range(300):
        words = rng.choices(filler, k=rng.randrange(80))
        for _ in range(rng.randrange(3)):
            notice = rng.choice(NOTICES)[1].split()
            if rng.random() < 0.5:
                notice[rng.randrange(len(notice))] = "edited"
            if rng.random() < 0.2:
                notice = notice[: rng.randrange(len(notice)) + 1]
            words += notice + rng.choices(filler, k=rng.randrange(40))
        rows.append((i, rng.choice([" ", "\n", " - "]).join(words), None))
    return rows


def test_notices_match_all_comparisons(spark):
    rows = made_up_rows()
    got = license_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    want = brute(rows, NOTICES)
    assert {(r.doc_id, r.license, r.notice, round(r.similarity, 9)) for r in got} == want
    assert len(got) == len(want) > 100


def test_usual_wordings_and_versions(spark):
    gnu = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    texts = {
        "This project is licensed under the MIT License": "MIT",
        gnu.format("General Public License", "2"): "GPL-2.0-or-later",
        gnu.format("General Public License", "3"): "GPL-3.0-or-later",
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1-or-later",
        gnu.format("Affero General Public License", "3"): "AGPL-3.0-or-later",
        isc: "ISC",
        "Text is available under CC BY-SA 4.0 unless noted": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License": "CC-BY-3.0",
        "The code is released under the terms of the GPLv3 by its authors": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0 (the License)": "Apache-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        isc + " THE SOFTWARE IS PROVIDED AS IS": "ISC",
        # The text of one GNU license mentions another.
        gnu.format("General Public License", "3") + " See the GNU Affero General Public License.": "GPL-3.0-or-later",
    }
    table = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.license) for r in license_notices(table).collect()}
    assert got == set(enumerate(texts.values()))


def test_odd_notices_and_an_empty_table(spark):
    table = spark.createDataFrame([(None, "one two three four five six", None)] * 2, SCHEMA)
    notices = [("A", "one two"), ("B", ""), ("C", "two three four five six")]
    assert [(r.doc_id, r.license) for r in license_notices(table, notices).collect()] == [(None, "C")] * 2
    assert license_notices(table, [("A", "one two")]).count() == 0
    assert license_notices(table.limit(0)).count() == 0


def test_the_plan_has_no_python_and_no_shuffle(spark):
    plan = license_notices(spark.createDataFrame([(1, "a", "b")], SCHEMA))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
