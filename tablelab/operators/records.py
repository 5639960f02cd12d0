"""Positional records: picking fields by position, keeping rows of a given arity, and SQL
stages over a table.

A raw record is an array of text fields (see ``functions.fields.split_fields``). Fields
are named and cast at the point of use; a SQL statement over ``__THIS__`` can add columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_fields(
    df: DataFrame, col: str, fields: Sequence[tuple[int, str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Pick fields by 0-based position, naming and casting them: ``(index, name, type)``.

    Extra fields are ignored. Under ANSI mode a short row or a bad number is an error,
    as it is for the JVM's indexing and number parsing.
    """
    return df.select(
        *keep, *[F.col(col)[i].cast(t).alias(name) for i, name, t in fields]
    )


def filter_arity(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows whose field array has exactly ``n`` fields; the others are dropped."""
    return df.where(F.size(col) == n)


def sql_transform(df: DataFrame, statement: str) -> DataFrame:
    """Run ``statement`` over ``df``, which it names ``__THIS__``."""
    return SQLTransformer(statement=statement).transform(df)


def period_averages(
    df: DataFrame, entity: str | None, period: str, measures: Sequence[str]
) -> DataFrame:
    """Rows and the mean of each measure per (entity, period), or per period."""
    keys = [c for c in (entity, period) if c]
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(m).alias(f"avg_{m}") for m in measures]
    )
