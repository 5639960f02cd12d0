"""Physical plans: no row-at-a-time Python UDF, no single-task window over the log, and
column pruning into the Parquet scan."""

import pytest

from tablelab.plans import census, characters, movies, players, purchases, ratings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    purchases.purchase_user_summary, census.census_records, census.census_frequency_tables,
    characters.character_records,
    players.player_career_series, movies.genre_rating_averages, ratings.latest_rating_per_pair,
])
def test_no_python_udf(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [ratings.rating_positions, ratings.ratings_kfold, ratings.ratings_holdout])
def test_positions_never_use_one_task(spark, sf001, job):
    assert "SinglePartition" not in _plan(job(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(ratings.ratings_kfold(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("rating#" not in s and "rated_at" not in s for s in scans)


def test_latest_rating_is_kept_in_a_hash_table(spark, sf001):
    plan = _plan(ratings.latest_rating_per_pair(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_only_the_top_films_are_looked_up(spark, sf001):
    plan = _plan(movies.most_rated_movies(spark, sf001))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
