"""Nearest-value matching: each probe value gets the closest candidate value.

This is a two-way as-of join. Distinct probe and candidate values are put into one
column, split into value ranges (approximate quantiles), and within each range a running
``max`` of candidates from below and a running ``min`` from above give each probe its two
neighbours. Ranges without a neighbour borrow it from the nearest range that has one,
through a table with one row per range. Ties go to the larger candidate.

Only distinct values take part, so a value repeated by many probes costs one row; the
matches are joined back to the probes on the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.operators.ordering import _BUCKET, _with_bucket, plan_ranges
from tablelab.session import checkpointed

DEFAULT_ROWS_PER_RANGE = 2_000_000


def nearest_matches(
    probes: DataFrame,
    candidates: DataFrame,
    probe_col: str,
    candidate_col: str,
    match_col: str = "match",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Distinct probe values with their nearest candidate value (null if none)."""
    p = probes.select(F.col(probe_col).cast("bigint").alias("v")).where(F.col("v").isNotNull())
    c = candidates.select(F.col(candidate_col).cast("bigint").alias("v")).where(
        F.col("v").isNotNull()
    )
    values = (
        p.distinct().withColumn("is_cand", F.lit(False))
        .unionByName(c.distinct().withColumn("is_cand", F.lit(True)))
    )
    # Distinct values feed the range planning and the matching; compute them once.
    values = checkpointed(values)
    ranges = plan_ranges(values, "v", rows_per_range)
    b = _with_bucket(values, ranges)
    cand = F.when(F.col("is_cand"), F.col("v"))
    # Per range: its greatest and least candidate; then the nearest ones before and after.
    per_range = b.groupBy(_BUCKET).agg(F.max(cand).alias("hi"), F.min(cand).alias("lo"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(_BUCKET).rowsBetween(1, Window.unboundedFollowing)
    # One row per range: bounded by the number of ranges we chose.
    borrow = F.broadcast(
        per_range.select(
            _BUCKET,
            F.max("hi").over(before).alias("prev_hi"),
            F.min("lo").over(after).alias("next_lo"),
        )
    )
    up_to = Window.partitionBy(_BUCKET).orderBy("v").rangeBetween(Window.unboundedPreceding, 0)
    from_here = Window.partitionBy(_BUCKET).orderBy("v").rangeBetween(0, Window.unboundedFollowing)
    local = b.select(
        _BUCKET, "v", "is_cand",
        F.max(cand).over(up_to).alias("below"),
        F.min(cand).over(from_here).alias("above"),
    ).where(~F.col("is_cand"))
    j = local.join(borrow, _BUCKET, "left")
    below = F.coalesce(F.col("below"), F.col("prev_hi"))
    above = F.coalesce(F.col("above"), F.col("next_lo"))
    match = (
        F.when(below.isNull(), above)
        .when(above.isNull(), below)
        .when(F.col("v") - below < above - F.col("v"), below)
        .otherwise(above)
    )
    return j.select(F.col("v").alias(probe_col), match.alias(match_col))


def nearest_join(
    probes: DataFrame,
    candidates: DataFrame,
    probe_col: str,
    candidate_col: str,
    match_col: str = "match",
) -> DataFrame:
    """Every probe row with the nearest candidate value in ``match_col``."""
    m = nearest_matches(probes, candidates, probe_col, candidate_col, "__m")
    keyed = probes.withColumn("__k", F.col(probe_col).cast("bigint"))
    m = m.select(F.col(probe_col).cast("bigint").alias("__k"), "__m")
    return keyed.join(m, "__k", "left").drop("__k").withColumnRenamed("__m", match_col)


def nearest_values(
    probes: DataFrame, candidates: DataFrame, probe_col: str, candidate_col: str,
    match_col: str = "match",
) -> DataFrame:
    """The distinct candidate values that are the nearest match of some probe."""
    m = nearest_matches(probes, candidates, probe_col, candidate_col, match_col)
    return m.where(F.col(match_col).isNotNull()).select(match_col).distinct()
