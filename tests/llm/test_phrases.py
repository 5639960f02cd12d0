"""Collocations against counting every phrase in Python."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tablelab.llm import phrases, queries
from tablelab.llm.phrases import add_up, build_automaton, collocations, piece_words, read_automaton


def plain_collocations(rows, max_words=4, min_count=30, absorbed=80, top=2000):
    """``rows`` are (text, lang)."""
    words, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, max_words + 1):
                for i in range(len(found) - size + 1):
                    counts[lang or "und"][tuple(found[i : i + size])] += 1
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in often.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        scored = []
        for p, a in often.items():
            if 100 * longer[p] >= absorbed * a:
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(result)


def made_up_rows(seed):
    """Texts of a few made-up words, with odd white space, capitals and signs."""
    rng = random.Random(seed)
    vocabulary = ["New", "york", "é", "Éa", "the", "a-b", "\x00", "x y", "🙂", "of", "state"]
    gaps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", "; ", "\x0b", " ! ", "?"]
    rows = []
    for _ in range(120):
        text = "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "de", None, "und"])))
    return rows + [(None, "en"), ("", None), (" . ", "fr"), ("new york state of the " * 40, "en"), rows[0], rows[0]]


@pytest.mark.parametrize("block, size", [(2_000_000, 4_000_000), (50, 60)])
def test_same_as_counting_every_phrase(spark, monkeypatch, block, size):
    """Small blocks and ranges make phrases span many of them."""
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "RANGE_SIZE", size)
    monkeypatch.setattr(phrases, "PROBE_STEP", 16)
    rows = made_up_rows(block)
    table = spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, n int").repartition(5)
    got = collocations(table, min_count=6, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain_collocations(rows, min_count=6, top=40)
    assert len(want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_no_texts_no_phrases(spark):
    table = spark.createDataFrame([(None, "en"), ("", None), ("one two", "en")], "text string, lang string")
    assert collocations(table).count() == 0
    assert collocations(table.limit(0)).count() == 0


def test_automaton_gives_back_its_grams():
    rng = np.random.default_rng(2)
    grams = rng.integers(1, 5, (300, 3))
    grams[:40, 1:] = 0
    grams[40:80, 2] = 0
    distinct, weights = add_up(grams, np.ones(300, np.int64))
    assert dict(zip(map(tuple, distinct.tolist()), weights.tolist())) == Counter(map(tuple, grams.tolist()))
    words = pa.array([b"a", b"b", b"c", b"d", b"e"])
    row = dict(zip(phrases._COLUMNS, build_automaton(words, distinct[20:], weights[20:])))
    again, kept = read_automaton(row, 3)
    assert (kept == weights[20:]).all()
    names = row["words"].split(b"\n")
    assert [[names[i - 1] for i in g if i] for g in again] == [
        [words[int(i) - 1].as_py() for i in g if i] for g in distinct[20:]
    ]


def test_words_know_their_text_and_piece():
    words, text, piece = piece_words(pa.array(["A b.c", None, "", "d", ", e"])[0:5])
    assert words.to_pylist() == [b"a", b"b", b"c", b"d", b"e"]
    assert text.tolist() == [0, 0, 0, 3, 4]
    assert len(set(piece.tolist())) == 4 and piece[0] == piece[1]


def test_documents_query(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "documents.parquet")).to_pylist()
    want = plain_collocations([(r["text"], r["lang"]) for r in rows])
    assert sorted(map(tuple, queries.document_collocations(spark, sf001).collect())) == want
