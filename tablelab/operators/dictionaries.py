"""Value-to-code dictionaries, their inverses, and encoding columns with them.

A dictionary is a table ``(value, code)`` and is applied with an equi-join. Spark
broadcasts it if it is small and shuffles both sides if it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.operators.ordering import Ranges, with_position
from tablelab.session import run_dir


def build_positional_dictionary(
    df: DataFrame,
    value: str,
    order_by: str,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Code = 0-based position of the row by ``order_by``; a repeated value keeps its last.

    Rows with a null value still take a position, so codes can have gaps.
    """
    pos = with_position(df, order_by, name="__pos", ranges=ranges)
    return (
        pos.where(F.col(value).isNotNull())
        .groupBy(F.col(value).alias("value"))
        .agg((F.max("__pos") - 1).cast("int").alias("code"))
    )


def invert_dictionary(dictionary: DataFrame) -> DataFrame:
    """Code to value; where values share a code, the greatest value wins."""
    return dictionary.groupBy("code").agg(F.max("value").alias("value"))


def sorted_dictionary(
    values: DataFrame, group: str, value: str, code: str = "code"
) -> DataFrame:
    """Dense 0-based codes of the distinct values of each group, in code-point order.

    A window per group ranks the group's distinct values; the number of distinct values of
    a category field is bounded by its domain, not by the number of rows.
    """
    distinct = values.select(group, value).distinct()
    w = Window.partitionBy(group).orderBy(F.col(value).asc_nulls_first())
    return distinct.withColumn(code, (F.dense_rank().over(w) - 1).cast("int"))


def encode_columns(
    df: DataFrame,
    dictionary: DataFrame,
    columns: dict[str, str],
    group: str = "field_name",
    value: str = "value",
    code: str = "code",
) -> DataFrame:
    """Add a code column for each ``{source column: group name}`` of ``columns``.

    The codes are named ``<source>_code``; a value missing from the dictionary gives null.
    """
    # Saved as a table, whose size Spark knows: it broadcasts what is small enough for that.
    path = run_dir(df.sparkSession, "dictionary")
    dictionary.select(group, value, code).write.parquet(path)
    saved = df.sparkSession.read.parquet(path)
    for source, name in columns.items():
        entries = saved.where(F.col(group) == name).select(F.col(value).alias("value"), code)
        df = encode(df, source, entries.withColumnRenamed(code, "code"), f"{source}_code")
    return df


def encode(df: DataFrame, col: str, dictionary: DataFrame, out: str) -> DataFrame:
    """Add the dictionary code of ``col`` as ``out`` (null when absent)."""
    d = dictionary.select(F.col("value").alias("__v"), F.col("code").cast("int").alias(out))
    return df.join(d, df[col] == d["__v"], "left").drop("__v")


def decode(df: DataFrame, col: str, inverse: DataFrame, out: str) -> DataFrame:
    """Add the value of the code ``col`` as ``out`` (null when absent)."""
    d = inverse.select(F.col("code").alias("__c"), F.col("value").alias(out))
    return df.join(d, df[col] == d["__c"], "left").drop("__c")


def index_strings(df: DataFrame, input_col: str, output_col: str, keep_nulls: bool = True) -> DataFrame:
    """Code each value by its rank in descending frequency (0.0 for the most frequent;
    ties by value). Null values get a null code when ``keep_nulls``; otherwise nulls and
    values unseen at fit time are errors."""
    from pyspark.ml.feature import StringIndexer

    indexer = StringIndexer(
        inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc",
        handleInvalid="keep" if keep_nulls else "error",
    )
    out = indexer.fit(df).transform(df)
    if keep_nulls:
        out = out.withColumn(
            output_col, F.when(F.col(input_col).isNotNull(), F.col(output_col))
        )
    return out
