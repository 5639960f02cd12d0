"""Fingerprints and their groups against comparing all pairs in Python."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
import xxhash
from tablelab.llm.components import connected_components
from tablelab.llm.simhash import _node_pairs, majority_bits, near_prints, simhash_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, max_bits):
    """The smallest id reachable from each (id, fingerprint) row."""
    near = {i: {j for j, q in prints if (p ^ q).bit_count() <= max_bits} for i, p in prints}
    found = {}
    for i, _ in sorted(prints):
        todo = [] if i in found else [i]
        while todo:
            j = todo.pop()
            if j not in found:
                found[j] = i
                todo += near[j]
    return found


def made_up_texts():
    rng = random.Random(4)
    words = ["The", "naïve", "ÉTÉ", "x", "blue", "under", "seven", "rain", " ", "never"]
    base = [rng.choice(words) for _ in range(700)]
    texts = [None, "", " \t\n", "One", "one two", "ONE TWO", "\x1cone\x0btwo three", "a b c"]
    for n in (5, 60, 700):
        for _ in range(12):
            copy = base[:n]
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(n)] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    return texts


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {r.doc_id: r for r in simhash_groups(table, shingle=3, max_bits=2).collect()}
    prints = [(i, brute_fingerprint(t, 3)) for i, t, _ in rows]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints}
    assert {i: r.component_id for i, r in got.items()} == brute_components(prints, 2)


@pytest.mark.parametrize("node_size", [8192, 40, 3])
def test_trie_join_finds_every_close_fingerprint(spark, node_size):
    rng = random.Random(8)
    prints = {0, 2**64 - 1, 1 << 63}
    for _ in range(60):
        centre = rng.getrandbits(64)
        for _ in range(6):
            prints.add(centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (2**64 - 1))
    signed = [(p - (p >> 63 << 64),) for p in prints]
    links = near_prints(spark.createDataFrame(signed, "print long"), 2, node_size)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    got = [roots.get(p, p) for (p,) in signed]
    want = brute_components([(p, p % 2**64) for (p,) in signed], 2)
    assert len(set(zip(got, (want[p] for (p,) in signed)))) == len(set(got)) == len(set(want.values()))


def test_a_crowded_prefix_is_split(spark):
    """Made-up fingerprints that nearly all begin alike still go to tasks in small groups."""
    rng = random.Random(4)
    prints = {rng.getrandbits(30) + (5 << 40) for _ in range(900)} | {rng.getrandbits(63) for _ in range(50)}
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    pairs = _node_pairs(table, 2, 100).groupBy("depth", "low", "high").count()
    assert pairs.agg(F.max("count")).first()[0] <= 200
    links = near_prints(table, 2, 100)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = brute_components([(p, p) for p in prints], 2)
    assert {p: roots.get(p, p) for p in prints} == want


def test_components_of_a_path_a_star_and_odd_links(spark):
    path = [(i, i + 1) for i in range(50)]
    links = [*path, *[(1000, 1001 + i) for i in range(30)], (7, 7), (None, 3), (2000, None)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(1, 51)} | {
        (1001 + i, 1000) for i in range(30)
    }


def test_majority_counts_long_groups():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    starts = np.array([0, 0, 1, 256, 1000, 3000])
    got = majority_bits(hashes, starts)
    for k, (a, b) in enumerate(zip(starts, starts[1:])):
        want = sum(1 << i for i in range(64) if 2 * sum(int(h) >> i & 1 for h in hashes[a:b]) > b - a)
        assert int(got[k]) == want


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    rows = [(None, "a b c"), (None, "a b c"), (5, "a b c"), (None, "z y x w")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id) for r in simhash_groups(table, 3, 2).collect() if r.doc_id)
    assert got == [(5, 5)]
    assert simhash_groups(table, 3, 2).count() == 4
    assert simhash_groups(table.limit(0), 3, 2).count() == 0
