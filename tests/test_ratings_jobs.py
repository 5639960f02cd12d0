"""Split files, sketches and the range-position operator."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tablelab.operators.ordering import holdout_assign, kfold_assign, plan_ranges, with_position
from tablelab.plans import ratings

from .conftest import data_root
from .oracle import assert_same, duck


def test_positions_with_many_ranges_and_hot_key(spark):
    # Small made-up log: key 7 owns a third of the rows, order values have gaps.
    rows = [(i * 3 + (i % 5), 7 if i % 3 == 0 else i % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "line_no long, user_id long")
    ranges = plan_ranges(df, "line_no", rows_per_bucket=97)
    assert len(ranges.splits) > 20
    got = with_position(with_position(df, "line_no", name="pos", ranges=ranges),
                        "line_no", ["user_id"], name="upos", ranges=ranges).collect()
    order = sorted(rows)
    want_pos = {ln: i + 1 for i, (ln, _) in enumerate(order)}
    seen = {}
    want_upos = {}
    for ln, u in order:
        seen[u] = seen.get(u, 0) + 1
        want_upos[ln] = seen[u]
    assert {r.line_no: (r.pos, r.upos) for r in got} == {ln: (want_pos[ln], want_upos[ln]) for ln, _ in rows}


def test_kfold_and_holdout_small(spark):
    users = [2, 10, 2, 2, 10, 7, 10, 2, 7, 10]
    df = spark.createDataFrame([(i + 1, u) for i, u in enumerate(users)], "line_no long, user_id long")
    folds = [r.test_fold for r in kfold_assign(df, "line_no", 5).orderBy("line_no").collect()]
    assert folds == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    seven = df.where("line_no <= 7")
    assert [r.test_fold for r in kfold_assign(seven, "line_no", 5).orderBy("line_no").collect()] == [1, 1, 2, 3, 3, 4, 5]
    cases = [(1, 2, 0, [1, 2, 3, 5, 6, 9]), (1, 2, 3, [1, 2, 3]), (3, 4, 0, [4, 7, 8, 10]),
             (2, 3, -1, [3, 4, 5, 7, 9]), (3, 2, 0, [])]
    for start, stop, cap, want in cases:
        out = holdout_assign(df, "user_id", "line_no", start, stop, cap)
        got = sorted(r.line_no for r in out.where("set_name = 'test'").collect())
        assert got == want, (start, stop, cap)


def test_split_files_sort_each_row_once(spark, sf001, monkeypatch):
    written = []
    monkeypatch.setattr(ratings, "write_sorted_splits", lambda df, *_, **__: written.append(df))
    ratings.ratings_split_files(spark, sf001)
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    # The plan is read from below: rows are moved, and then copied into the splits.
    assert plan.index("Generate explode") < plan.index("Exchange rangepartitioning")


def test_split_files(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "splits")
    df = ratings.ratings_split_files(spark, sf001, out)
    assert_same(df, duck(sf001), ratings.RATINGS_SPLIT_FILES_SQL)
    # Every written set is sorted by user then movie.
    for split in ["u1", "ua"]:
        for set_name in ["base", "test"]:
            folder = os.path.join(out, f"split_name={split}", f"set_name={set_name}")
            parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
            keys = []
            for p in parts:
                with open(os.path.join(folder, p)) as fh:
                    keys += [tuple(int(x) for x in line.split("\t")[:2]) for line in fh]
            assert keys == sorted(keys)
    # Rewriting one split replaces only that split.
    before = df.count()
    again = ratings.assign_splits(ratings._ratings(spark, sf001)).where("split_name = 'u2'")
    ratings.write_splits(again.select("user_id", "movie_id", "rating", "rated_at", "line_no",
                                      "split_name", "set_name"), out)
    assert ratings.read_splits(spark, out).count() == before


def test_sketches_within_bounds(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "ratings.parquet")
    exact = dict(con.execute(f"SELECT movie_id, count(DISTINCT user_id) FROM '{path}' GROUP BY 1").fetchall())
    got = {r.movie_id: r.approx_raters for r in ratings.approx_distinct_raters(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.1 * exact[m] for m in exact)
    ts = sorted(r[0] for r in con.execute(f"SELECT epoch_us(rated_at) FROM '{path}'").fetchall())
    n = len(ts)
    for r in ratings.approx_rating_time_quantiles(spark, sf001).collect():
        t = int(r.rated_at.timestamp() * 1_000_000)
        p = r.probability
        assert sum(1 for x in ts if x <= t) >= (p - 0.01) * n
        assert sum(1 for x in ts if x < t) <= (p + 0.01) * n
    lines = sorted(c for (c,) in con.execute(f"SELECT count(*) FROM '{path}' GROUP BY user_id").fetchall())
    u = len(lines)
    for r in ratings.approx_user_activity_quantiles(spark, sf001).collect():
        p, v = r.probability, r.lines
        assert sum(1 for x in lines if x <= v) >= (p - 0.01) * u
        assert sum(1 for x in lines if x < v) <= (p + 0.01) * u
        if p == 1.0:
            assert v == lines[-1]


def test_approx_top_products(spark, sf001):
    from tablelab.plans import purchases

    con = duck(sf001)
    exact = dict(con.execute(
        f"SELECT product, count(*) FROM ({purchases.PURCHASE_LINES_SQL}) GROUP BY 1").fetchall())
    m = sum(exact.values())
    got = {r.product: r.approx_purchases for r in purchases.approx_top_products(spark, sf001).collect()}
    for p, c in exact.items():
        if c >= 0.01 * m:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= 0.009 * m
        assert abs(est - exact[p]) <= 0.001 * m


def test_holdout_suite_caps_each_holdout(spark):
    from tablelab.operators.ordering import holdout_tests

    users = [2, 10, 2, 2, 10, 7, 10, 2, 7, 10]
    df = spark.createDataFrame([(i + 1, u) for i, u in enumerate(users)], "line_no long, user_id long")
    out = holdout_tests(df, "user_id", "line_no", [("ua", 1, 2), ("ub", 3, 4)], max_test=2)
    got = sorted((r.split_name, r.line_no) for r in out.collect())
    assert got == [("ua", 1), ("ua", 2), ("ub", 4), ("ub", 7)]
