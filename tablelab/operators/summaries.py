"""Frequency tables, top-k reports and the one-row purchase summary.

All of these are grouped aggregations that Spark runs as a partial (map-side) aggregate,
one shuffle on the grouping key, and a final aggregate, so a hot key costs one row per
map task in the shuffle rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(
    df: DataFrame,
    col: str | Column,
    name: str | None = None,
    where: Column | None = None,
    sort: bool = False,
    count_name: str = "count",
) -> DataFrame:
    """Rows per value of ``col`` (null is a group), optionally within ``where``.

    With ``sort`` the rows come by count descending, then value ascending, nulls last.
    """
    c = F.col(col) if isinstance(col, str) else col
    name = name or (col if isinstance(col, str) else "value")
    src = df.where(where) if where is not None else df
    out = src.groupBy(c.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    if sort:
        out = out.orderBy(F.desc(count_name), F.asc_nulls_last(name))
    return out


def profile_counts(
    df: DataFrame,
    cols: Sequence[str],
    column_name: str = "column_name",
    value_name: str = "value",
    count_name: str = "count",
) -> DataFrame:
    """A frequency table for each of ``cols`` in one scan and one shuffle.

    Each row is unpivoted to one (column, value) pair per column; the pairs are counted.
    Values are compared as text; null is one value.
    """
    stacked = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias(column_name), F.col(c).cast("string").alias(value_name))
                    for c in cols
                ]
            )
        ).alias("__kv")
    ).select("__kv.*")
    return stacked.groupBy(column_name, value_name).agg(F.count(F.lit(1)).alias(count_name))


def top_values(
    df: DataFrame,
    col: str,
    k: int,
    count_name: str = "count",
    rank_name: str = "rank",
) -> DataFrame:
    """The ``k`` most frequent values of ``col`` with their counts and 1-based ranks.

    Ties go to the smaller value. The sort is a top-k (each task keeps ``k`` rows), so no
    task sorts all groups.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc_nulls_last(col)).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc(count_name), F.asc_nulls_last(col))
    # At most k rows reach this window.
    return top.select(F.row_number().over(w).alias(rank_name), col, count_name)


def purchase_summary(
    df: DataFrame,
    user: str = "user",
    product: str = "product",
    price: str = "price",
) -> DataFrame:
    """One row: purchases, distinct users, revenue, the top product and its count.

    Popularity counts rows, not money; ties go to the smaller product; with no rows the
    totals are 0 and the top product is null.
    """
    # One pass gives a row per product and a row per user.
    rows = df.select(F.col(product).alias("__product"), F.col(user).alias("__user"), F.col(price).alias("__price"))
    groups = rows.groupingSets([["__product"], ["__user"]], "__product", "__user").agg(
        F.grouping("__user").alias("__of_product"), F.count(F.lit(1)).alias("__n"), F.sum("__price").alias("__rev")
    )
    of_product = F.col("__of_product") == 1
    lines = F.when(of_product, F.col("__n"))
    return groups.agg(
        F.coalesce(F.sum(lines), F.lit(0)).cast("bigint").alias("purchases"),
        F.count(F.when(~of_product, F.col("__user"))).alias("users"),
        F.coalesce(F.sum(F.when(of_product, F.col("__rev"))), F.lit(0.0)).cast("double").alias("revenue"),
        F.min_by("__product", F.when(of_product, F.struct(-F.col("__n"), "__product"))).alias("top_product"),
        F.coalesce(F.max(lines), F.lit(0)).cast("bigint").alias("top_count"),
    )


def report_lines(summary: DataFrame) -> DataFrame:
    """The purchase summary as printable report lines (one ``line`` per fact)."""
    return summary.select(
        F.explode(
            F.array(
                F.format_string("%d lines bought", "purchases"),
                F.format_string("%d buyers", "users"),
                F.format_string("%.2f spent", "revenue"),
                F.format_string(
                    "bought most often: %s, on %d lines", "top_product", "top_count"
                ),
            )
        ).alias("line")
    )
