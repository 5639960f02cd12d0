"""Nearest-value matching against a brute-force search, with many ranges."""

import random

from tablelab.operators.nearest import nearest_join, nearest_matches, nearest_values


def _brute(v, cands):
    if not cands:
        return None
    return min(cands, key=lambda c: (abs(c - v), -c))


def test_fixture_ties(spark):
    probes = spark.createDataFrame([(v,) for v in [5, 10, 15, 29, 30, 99]], "v int")
    cands = spark.createDataFrame([(10,), (20,), (40,)], "c int")
    got = {r.v: r.match for r in nearest_join(probes, cands, "v", "c").collect()}
    assert got == {5: 10, 10: 10, 15: 20, 29: 20, 30: 40, 99: 40}
    assert sorted(r.match for r in nearest_values(probes, cands, "v", "c").collect()) == [10, 20, 40]


def test_many_ranges_match_brute_force(spark):
    rnd = random.Random(5)
    cands = sorted({rnd.randint(-500, 500) * 3 for _ in range(120)})
    probes = [rnd.randint(-1700, 1700) for _ in range(700)] + [None, None, cands[0], cands[-1] + 1]
    pdf = spark.createDataFrame([(p,) for p in probes], "v int")
    cdf = spark.createDataFrame([(c,) for c in cands] + [(None,)], "c int")
    got = {r.v: r.m for r in nearest_matches(pdf, cdf, "v", "c", "m", rows_per_range=17).collect()}
    for p in probes:
        if p is not None:
            assert got[p] == _brute(p, cands), p
    joined = nearest_join(pdf, cdf, "v", "c", "m").collect()
    assert len(joined) == len(probes)


def test_no_candidates(spark):
    pdf = spark.createDataFrame([(1,), (2,)], "v int")
    cdf = spark.createDataFrame([(None,)], "c int")
    assert {r.m for r in nearest_join(pdf, cdf, "v", "c", "m").collect()} == {None}
    assert nearest_values(pdf, cdf, "v", "c").count() == 0
