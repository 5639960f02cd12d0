"""The rating warehouse: outcomes by month, the written rows, and months that are loaded again."""

import os

import pytest

from tablelab.plans import warehouse
from tablelab.sources.tables import load

from .conftest import data_root
from .oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loading_twice_gives_the_same_table(spark, tmp_path, folder):
    data_dir, out = os.path.join(data_root(), folder), str(tmp_path / "warehouse")
    con, judged = duck(data_dir), warehouse.JUDGED_RATINGS_SQL
    for _ in range(2):
        assert_same(
            warehouse.rating_warehouse_load(spark, data_dir, out), con, warehouse.RATING_WAREHOUSE_LOAD_SQL
        )
        loaded = f"SELECT * EXCLUDE (outcome) FROM ({judged}) WHERE outcome = 'loaded'"
        assert_same(warehouse.warehouse_ratings(spark, out), con, loaded)
        assert_same(
            warehouse.quarantined_ratings(spark, out), con, f"SELECT * FROM ({judged}) WHERE outcome <> 'loaded'"
        )


def test_only_months_that_are_loaded_again_change(spark, tmp_path):
    """Made-up lines: the second load has one month, and nothing to set aside in it."""
    schema = "line_no long, user_id long, movie_id long, rating int, rated_at timestamp"

    def log(*rows):
        text = spark.createDataFrame(rows, "line_no long, user_id long, movie_id long, rating int, rated_at string")
        return text.selectExpr("line_no", "user_id", "movie_id", "rating", "timestamp(rated_at) AS rated_at")

    viewers, movies = spark.createDataFrame([(1,)], "user_id long"), spark.createDataFrame([(5,)], "movie_id long")
    out = str(tmp_path / "warehouse")
    first = log((1, 1, 5, 4, "2024-01-03"), (2, 1, 5, None, "2024-01-04"), (3, 1, 5, 2, "2024-02-01"), (4, 9, 5, 2, "2024-02-01"))
    warehouse.load_ratings(first, viewers, movies, out)
    warehouse.load_ratings(log((7, 1, 5, 3, "2024-01-09")), viewers, movies, out)
    assert {r.line_no for r in warehouse.warehouse_ratings(spark, out).collect()} == {7, 3}
    assert {(r.line_no, r.outcome) for r in warehouse.quarantined_ratings(spark, out).collect()} == {(4, "unknown_viewer")}
    empty = spark.createDataFrame([], schema)
    assert warehouse.load_ratings(empty, viewers, movies, out).count() == 0
    assert warehouse.warehouse_ratings(spark, out).count() == 2
