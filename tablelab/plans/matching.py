"""Matching rater ages to the ages that occur among census records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators.nearest import nearest_join, nearest_values
from tablelab.plans.census import census_records
from tablelab.sources.tables import load


def _inputs(spark: SparkSession, data_dir: str):
    viewers = load(spark, data_dir, "viewers").select("user_id", "age").where(
        F.col("age").isNotNull()
    )
    ages = census_records(spark, data_dir).select("age").where(F.col("age").isNotNull())
    return viewers, ages


def nearest_age_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's age with the nearest census age (ties to the larger)."""
    viewers, ages = _inputs(spark, data_dir)
    return nearest_join(viewers, ages, "age", "age", "matched_age").select(
        "user_id", "age", F.col("matched_age").cast("int")
    )


def nearest_age_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census ages that are the nearest match of at least one rater age."""
    viewers, ages = _inputs(spark, data_dir)
    return nearest_values(viewers, ages, "age", "age", "matched_age").select(
        F.col("matched_age").cast("int")
    )


def _census_ages_sql() -> str:
    from tablelab.plans.census import CENSUS_RECORDS_SQL

    return f"SELECT DISTINCT age FROM ({CENSUS_RECORDS_SQL}) WHERE age IS NOT NULL"


# DuckDB statements for tests: a brute-force search over all candidate ages.
NEAREST_AGE_MATCH_SQL = f"""
WITH c AS ({_census_ages_sql()}), v AS (SELECT user_id, age FROM viewers WHERE age IS NOT NULL),
m AS (SELECT v.user_id, c.age AS cand,
             row_number() OVER (PARTITION BY v.user_id ORDER BY abs(c.age - v.age), c.age DESC) AS rk
      FROM v CROSS JOIN c)
SELECT v.user_id, v.age, m.cand::INTEGER AS matched_age
FROM v LEFT JOIN m ON m.user_id = v.user_id AND m.rk = 1
"""

NEAREST_AGE_VALUES_SQL = f"""
SELECT DISTINCT matched_age FROM ({NEAREST_AGE_MATCH_SQL}) WHERE matched_age IS NOT NULL
"""
