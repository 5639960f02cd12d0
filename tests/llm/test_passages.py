"""Removal of repeated passages against comparing all windows in Python."""

import random
import re

import numpy as np
import pytest
from tablelab.llm.passages import remove_repeated_passages, run_hashes, sliding_minimum

SCHEMA = "doc_id long, text string, spans string"


def brute(rows, window):
    """(id, words, removed words, kept text) of each row."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, _ in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    result = set()
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        result.add((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return result


def made_up_rows(seed, window):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "é", "word", "Word", "x\x1cy", "long" * 20]
    passages = [[rng.choice(vocabulary) for _ in range(window + rng.randrange(60))] for _ in range(8)]
    rows = [(900, None, None), (901, " \n", None), (902, "a " * 400, None), (903, "a " * 300, None)]
    for i in range(60):
        words = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            words += passage[cut:] + passage[: rng.randrange(len(passage))]
            words += [rng.choice(vocabulary) for _ in range(rng.randrange(30))]
        rows.append((rng.randrange(800) * 100 + i, rng.choice([" ", "\t\n"]).join(words), None))
    return rows


@pytest.mark.parametrize("window", [50, 12, 3])
def test_words_of_repeated_windows_go(spark, window):
    rows = made_up_rows(window, window)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(4), window)
    assert {tuple(r) for r in got.collect()} == brute(rows, window)


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    text = " ".join(map(str, range(60)))
    table = spark.createDataFrame([(None, text, None), (2, text, None), (2, text, None), (3, text, None)], SCHEMA)
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(table).collect())
    assert got == [(0, 0), (2, 0), (2, 0), (3, 60)]
    assert remove_repeated_passages(table.limit(0)).count() == 0


def test_run_hashes_and_minima_depend_on_their_run_alone():
    values = np.random.default_rng(2).integers(0, 5, 500).astype(np.uint64)
    for width in (1, 2, 7, 43, 50):
        runs = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
        hashes = run_hashes(values, width, 0x9E3779B97F4A7C15)
        assert len(hashes) == len(runs)
        assert len(set(zip(runs, hashes))) == len(set(runs)) == len(set(hashes))
        assert sliding_minimum(values, width).tolist() == [min(r) for r in runs]
