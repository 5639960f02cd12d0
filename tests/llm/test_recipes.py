"""Exact duplicate groups against hashing whole texts in Python."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F
from tablelab.llm import recipes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = "Some words that go on. " * 3000  # longer than many chunks

# Made-up texts: case, accents, a null, empties, repeats and texts that differ late.
ROWS = [
    (1, "Plain text", "x"), (2, "plain TEXT", "y"), (3, "École", "x"), (4, "école", None),
    (5, None, "x"), (6, "", "x"), (7, LONG, "x"), (8, LONG.upper(), "x"), (9, LONG + "!", "x"),
    (10, "x" * 20000, "x"), (11, "X" * 20000, "x"), (12, "İstanbul", "x"), (13, "\n\n", "x"),
    # Letters whose lower case is younger than some tables of capitals.
    (14, "x Ⱟ", "x"), (15, "x ⱟ", "x"), (16, "x Ꟁ", "x"), (17, "x ꟁ", "x"), (18, "X ꟁ", "x"),
]
SCHEMA = "doc_id long, text string, recipe string"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


def test_groups_equal_texts_up_to_ascii_case(spark):
    got = recipes.exact_groups(spark.createDataFrame(ROWS, SCHEMA))
    assert {tuple(r) for r in got.collect()} == expected(ROWS)


def test_texts_with_ambiguous_chunks_are_compared_whole(spark, monkeypatch):
    """With a hash that is the same for every chunk, the groups stay exact."""
    monkeypatch.setattr(recipes.F, "xxhash64", lambda *_: recipes.F.lit(7).cast("long"))
    got = recipes.exact_groups(spark.createDataFrame(ROWS, SCHEMA))
    assert {tuple(r) for r in got.collect()} == expected(ROWS)


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    rows = [(None, "a", None), (None, "b", None), (2, "b", None), (2, "b", None)]
    got = recipes.exact_groups(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "kept")
    assert sorted(map(tuple, got.collect()), key=str) == [
        (2, True), (2, True), (None, False), (None, True),
    ]
    assert recipes.exact_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_put_in_front_leave_most_chunks_as_they_are(spark):
    """Made-up text of 6,000 words; chunks end where its content says so."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 14))) for _ in range(6000)]
    texts = [(" ".join(words),), ("seven words that were put in front " + " ".join(words),)]
    cut = F.regexp_extract_all("text", F.lit(recipes.CHUNK), F.lit(0))
    one, other = (set(r[0]) for r in spark.createDataFrame(texts, "text string").select(cut).collect())
    assert len(one) > 30 and len(one & other) >= len(one) - 5
