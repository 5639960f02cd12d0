"""Joining rows to the groups they belong to when one group may hold a large share of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to ``groups``, which has one row for each value of ``keys``.

    A table that was grouped by its join keys lies as the grouping left it, and Spark then
    cannot split a large partition of the other side. Joining on the keys as one struct deals
    both sides anew, so adaptive execution splits the rows of a hot key over many tasks.
    """
    right = groups.withColumnsRenamed({k: f"__{k}" for k in keys})
    joined = rows.join(right, F.struct(*keys) == F.struct(*[F.col(f"__{k}") for k in keys]), how)
    return joined.drop(*[f"__{k}" for k in keys])
