"""Loading the rating log into a clean table by month, with everything else set aside.

Every load writes its rows to a folder of its own and, when they are all written, a report by
month. A month's rows are those of the latest load that reported it. So a month that is loaded
again is replaced as a whole, a load that stops halfway changes nothing, and no file is ever
overwritten. Loads into one folder must not run at the same time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.skew import join_groups
from tablelab.plans.ratings import RATING_COLUMNS
from tablelab.session import run_dir
from tablelab.sources.tables import load

OUTCOMES = ["loaded", "unreadable", "unknown_viewer", "unknown_film", "repeated"]


def judge_lines(log: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``outcome``, one of ``OUTCOMES``: ``loaded`` or the first reason to set a line aside.

    A line is repeated if an earlier one has the same rater, film, rating and time.
    """
    keys = ["user_id", "movie_id", "rating", "rated_at"]
    repeats = (
        log.where(F.col("rating").isNotNull())
        .groupBy(*keys)
        .agg(F.min("line_no").alias("__first"), F.count(F.lit(1)).alias("__lines"))
        .where(F.col("__lines") > 1)
        .drop("__lines")
    )
    rows = join_groups(log, repeats, keys, "left")
    for table, key in ((viewers, "user_id"), (movies, "movie_id")):
        known = table.select(key).distinct().withColumn(f"__known_{key}", F.lit(True))
        rows = join_groups(rows, known, [key], "left")
    outcome = (
        F.when(F.col("rating").isNull(), "unreadable")
        .when(F.col("__known_user_id").isNull(), "unknown_viewer")
        .when(F.col("__known_movie_id").isNull(), "unknown_film")
        .when(F.col("line_no") > F.col("__first"), "repeated")
        .otherwise("loaded")
    )
    return rows.select(*log.columns, outcome.alias("outcome"))


def load_ratings(log: DataFrame, viewers: DataFrame, movies: DataFrame, folder: str) -> DataFrame:
    """Load ``log`` into the warehouse in ``folder``; returns the lines per month and outcome."""
    spark, number = log.sparkSession, time.time_ns()
    judged = judge_lines(log, viewers, movies).withColumn("month", F.trunc("rated_at", "month"))
    target = F.when(F.col("outcome") == "loaded", "ratings").otherwise("quarantine")
    rows = judged.withColumn("target", target)
    written = f"{folder}/rows/load={number}"
    # Rebalancing gives each month few files, and splits large months over many tasks.
    rows.hint("rebalance", "target", "month").write.partitionBy("target", "month").parquet(written)
    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    saved = spark.read.schema(rows.schema).parquet(written)
    report = f"{folder}/reports/load={number}"
    saved.groupBy("month").agg(F.count(F.lit(1)).alias("lines"), *counts).coalesce(1).write.parquet(report)
    return spark.read.parquet(report)


def _current(spark: SparkSession, folder: str, target: str) -> DataFrame:
    reports = spark.read.parquet(f"{folder}/reports")
    latest = reports.groupBy("month").agg(F.max("load").alias("load"))
    rows = spark.read.parquet(f"{folder}/rows").where(F.col("target") == target)
    return rows.join(latest, ["month", "load"], "left_semi").drop("month", "load", "target")


def warehouse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The clean ratings in the warehouse, with the columns of the log."""
    return _current(spark, folder, "ratings").drop("outcome")


def quarantined_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The lines set aside, with their ``outcome``."""
    return _current(spark, folder, "quarantine")


def rating_warehouse_load(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the rating log into the warehouse in ``folder`` and report the outcomes by month.

    Without ``folder`` the warehouse is a fresh folder under the checkpoint root.
    """
    log = load(spark, data_dir, "ratings").select(*RATING_COLUMNS)
    viewers, movies = load(spark, data_dir, "viewers"), load(spark, data_dir, "movies")
    return load_ratings(log, viewers, movies, folder or run_dir(spark, "rating_warehouse"))


# DuckDB statement for tests.
JUDGED_RATINGS_SQL = """
SELECT r.*, CASE WHEN rating IS NULL THEN 'unreadable'
                 WHEN user_id NOT IN (SELECT user_id FROM viewers) THEN 'unknown_viewer'
                 WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_film'
                 WHEN line_no > min(line_no) OVER (PARTITION BY user_id, movie_id, rating, rated_at)
                 THEN 'repeated' ELSE 'loaded' END AS outcome
FROM (SELECT line_no, user_id, movie_id, rating, rated_at FROM ratings) r
"""
RATING_WAREHOUSE_LOAD_SQL = f"""
SELECT date_trunc('month', rated_at)::DATE AS month, count(*)::BIGINT AS lines,
       count(*) FILTER (outcome = 'loaded')::BIGINT AS loaded,
       count(*) FILTER (outcome = 'unreadable')::BIGINT AS unreadable,
       count(*) FILTER (outcome = 'unknown_viewer')::BIGINT AS unknown_viewer,
       count(*) FILTER (outcome = 'unknown_film')::BIGINT AS unknown_film,
       count(*) FILTER (outcome = 'repeated')::BIGINT AS repeated
FROM ({JUDGED_RATINGS_SQL}) GROUP BY 1
"""
