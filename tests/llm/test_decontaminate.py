"""Leaked questions, copied and re-parameterised, against clean documents."""

import random

import pytest
from tablelab.llm import decontaminate
from tablelab.llm.decontaminate import benchmark_leaks

# Made-up questions and documents.
TRAIN = "A train leaves Dover at 9 and runs 120 km in 2 hours. How far does the train run in 5 hours if Anna waits 2 hours in Dover?"
PLAIN = "the quick brown fox jumps over the lazy dog while seven grey cats sleep under an old wooden table"
QUESTIONS = [(1, TRAIN), (2, PLAIN), (2, "another text of question two which shares its id but not its words"),
             (3, None), (4, "too short"), (5, ""), (None, "a question without any id that is nowhere to be found")]
FILLER = "some text that goes on and has nothing to do with any question at all "
DOCUMENTS = {
    1: TRAIN,
    2: FILLER * 30 + TRAIN + " " + FILLER * 3,
    # Other numbers and names, each in place of the same one.
    3: FILLER + TRAIN.replace("120", "300").replace("2 hours", "7 hours").replace("Dover", "Calais").replace("Anna", "Omar"),
    # A copy with one of two equal names changed.
    4: TRAIN.replace("Dover at", "Calais at"),
    5: FILLER + PLAIN.upper() + "!",
    6: PLAIN.replace("jumps", "leaps"),  # 5 of 15 windows lost
    7: " ".join(PLAIN.split()[:16]),  # 12 of 15 windows left
    8: " ".join(PLAIN.split()[:15]),  # 11 of 15 windows left
    9: FILLER * 50, 10: None, 11: "", 12: "too short",
    13: "another text of question two which shares its id but not its words",
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(QUESTIONS, "item_id long, text string")


def leaks(spark, rows, benchmark):
    table = spark.createDataFrame(rows, "doc_id long, text string, hash string")
    return benchmark_leaks(table, benchmark)


def test_copies_and_new_parameters_are_caught_and_others_left_alone(spark, benchmark):
    got = leaks(spark, [(i, t, "x") for i, t in DOCUMENTS.items()], benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (7, 2), (13, 2)}
    assert {r.doc_id for r in got if not r.same_values} == {3, 4}
    assert {r.doc_id: r.similarity for r in got}[7] == 0.8


def test_names_that_begin_sentences_may_change(spark):
    tom = "Tom has 5 red apples and 3 green apples. Tom gives 2 apples to Anna. How many apples does Tom have left now?"
    eva = "Eva buys 4 large boxes of tea for the office. Eva pays 12 dollars with her card. How much was one box?"
    benchmark = spark.createDataFrame([(1, tom), (2, eva)], "item_id long, text string")
    rows = [
        (1, tom.replace("Tom", "Sam"), None),
        (2, eva.replace("Eva", "Omar"), None),  # never inside a sentence
        (3, "Later that day Omar" + eva.replace("Eva", "Omar")[4:], None),  # inside one here only
        (4, tom.replace("Tom", "the old man"), None),
    ]
    got = leaks(spark, rows, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.similarity, r.same_values) for r in got} == {
        (1, 1, 1.0, False), (2, 2, 1.0, False), (3, 2, 1.0, False)
    }


def test_values_may_coincide_and_windows_that_break_the_mapping_are_left_out(spark):
    fruit = "a basket holds 3 apples and 5 pears and nobody eats any of them today"
    coins = "the first box has 7 coins in it while the second one also has 7 coins but no lid"
    words = [f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    # The value 8 six times, each in windows of its own.
    eights = " ".join(" ".join(words[4 * i : 4 * i + 4]) + " 8" for i in range(6)) + " x y z w"

    def eight(*new):
        parts = eights.split("8")
        return "".join(p + n for p, n in zip(parts, [*map(str, new), ""]))

    benchmark = spark.createDataFrame([(1, fruit), (2, coins), (3, eights)], "item_id long, text string")
    rows = [
        (1, fruit.replace("3", "4").replace("5", "4"), None),
        (2, coins.replace("7 coins in", "9 coins in"), None),
        (3, eight(6, 6, 6, 6, 6, 2), None),  # 5 of 30 windows break the mapping
        (4, eight(1, 2, 3, 4, 5, 6), None),  # no value prevails
        (5, eight(8, 8, 8, 1, 2, 3), None),
    ]
    got = {(r.doc_id, r.item_id): r for r in leaks(spark, rows, benchmark).collect()}
    assert set(got) == {(1, 1), (2, 2), (3, 3)}
    assert not any(r.same_values for r in got.values())
    assert got[1, 1].similarity == got[2, 2].similarity == 1
    assert got[3, 3].similarity == 25 / 30


def test_null_ids_repeated_rows_and_empty_tables(spark, benchmark):
    rows = [(None, PLAIN, None), (5, PLAIN, None), (5, PLAIN, None), (6, PLAIN + " " + PLAIN, None)]
    got = leaks(spark, rows, benchmark).select("doc_id", "item_id", "similarity").collect()
    assert sorted(map(tuple, got)) == [(5, 2, 1.0), (6, 2, 1.0)]
    assert leaks(spark, [], benchmark).count() == 0
    assert leaks(spark, rows, benchmark.limit(0)).count() == 0


def test_similarity_matches_sets_of_windows(spark):
    """Lower-case texts without placeholders, compared as plain sets of word windows."""
    rng = random.Random(3)
    words = ["red", "blue", "green", "grey"]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(5, 14)))) for i in range(150)]
    documents = [(i, " ".join(rng.choices(words, k=rng.randrange(400))), None) for i in range(40)]

    def windows(text):
        w = text.split()
        return [tuple(w[k : k + 5]) for k in range(len(w) - 4)]

    want = set()
    for item, question in items:
        for doc, text, _ in documents:
            there, asked = set(windows(text)), windows(question)
            share = sum(w in there for w in asked) / len(asked)
            if share >= decontaminate.SIMILARITY:
                want.add((doc, item, round(share, 9)))
    got = leaks(spark, documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in got.collect()} == want
    assert len(want) > 50
