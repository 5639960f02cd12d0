"""Readers for raw text inputs: lines, headerless delimited records, headed tables,
lookup lists and labelled corpora.

Every reader returns a lazy DataFrame. Records are split with JVM split semantics (see
``tablelab.functions.fields``), never with the CSV reader, because that one honours quotes
and pads short rows, which changes which records count as well formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelab.functions.fields import split_fields
from tablelab.operators.records import filter_arity


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], ordered: bool = False
) -> DataFrame:
    """One row per line: ``file_name``, ``line`` and, when ``ordered``, ``line_order``.

    ``line_order`` sorts lines as they appear: by file, block offset within the file, then
    the scan order inside a block. It is unique but has gaps; use
    ``operators.ordering.with_position`` for gap-free positions.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths)
    cols = [F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")]
    if ordered:
        cols.append(
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("line_order")
        )
    return raw.select(*cols)


def split_records(
    lines: DataFrame, sep: str, line_col: str = "line", fields_col: str = "fields"
) -> DataFrame:
    """Add the split field array of each line (trailing empty fields dropped)."""
    return lines.withColumn(fields_col, split_fields(line_col, sep))


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str,
    schema: str | StructType | None = None,
    arity: int | None = None,
) -> DataFrame:
    """Headerless, unquoted records: ``file_name``, ``line`` and ``fields``.

    With ``arity``, only records of so many fields are kept. With ``schema``, the result has
    its columns instead, taken from the fields in order; a field that is missing or cannot
    be read as its type is null.
    """
    records = split_records(read_lines(spark, paths), sep)
    if arity is not None:
        records = filter_arity(records, "fields", arity)
    if schema is None:
        return records
    columns = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    return records.select(
        *[F.get("fields", i).try_cast(c.dataType).alias(c.name) for i, c in enumerate(columns)]
    )


def read_headed_table(
    spark: SparkSession, path: str, sep: str = "\t", schema: str | StructType | None = None
) -> DataFrame:
    """A delimited file with a header row; an empty field is null.

    Every column is text unless ``schema`` gives names and types.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return (
        reader.option("sep", sep)
        .option("header", True)
        .option("inferSchema", False)
        .option("quote", "")
        .csv(path)
    )


def read_corpus(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``, laid out as ``<split>/<label>/<name>``.

    Returns ``path`` relative to ``root``, ``split`` and ``label`` from the two folders above
    the file (null where there are fewer), and ``body``.
    """
    raw = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    base = root.rstrip("/").split("://")[-1] + "/"
    # File paths come with encoded characters; a plus sign is meant as one.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_replace(full, r"^.*?" + _regex_quote(base), "")
    folders = F.reverse(F.split(rel, "/"))
    return raw.select(
        rel.alias("path"),
        F.get(folders, 2).alias("split"),
        F.get(folders, 1).alias("label"),
        F.col("value").alias("body"),
    )


def _regex_quote(s: str) -> str:
    import re

    return re.escape(s)


def number_lines(lines: DataFrame, name: str = "line_no") -> DataFrame:
    """Add gap-free 1-based line numbers to ``read_lines(..., ordered=True)`` output.

    Files are ordered by path and split offset; inside a split the scan order is the line
    order. Each split gets a rank (one row per split in the ranking, not per line), and
    the rank and the in-split row number form one numeric key for range positions.
    """
    from tablelab.operators.ordering import with_position

    keyed = lines.select(
        "*",
        F.col("line_order.file").alias("__file"),
        F.col("line_order.block").alias("__block"),
        F.col("line_order.row").bitwiseAND(F.lit((1 << 33) - 1)).alias("__row"),
    )
    splits = keyed.select("__file", "__block").distinct()
    ranked = splits.withColumn(
        "__split", F.dense_rank().over(Window.orderBy("__file", "__block")).cast("bigint")
    )
    numbered = keyed.join(ranked, ["__file", "__block"]).withColumn(
        "__key", F.shiftleft(F.col("__split"), 33) + F.col("__row")
    )
    return with_position(numbered, "__key", name=name).drop(
        "__file", "__block", "__row", "__split", "__key"
    )


def read_lookup(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """A lookup file as ``name, code``: ``name<sep>code`` lines when ``sep`` is given,
    else one name per line coded by its 0-based position among non-blank lines. Blank
    lines are skipped and names are trimmed."""
    from tablelab.functions.fields import trim_ws

    lines = read_lines(spark, path, ordered=True).where(trim_ws("line") != "")
    if sep is not None:
        parts = F.split("line", _regex_quote(sep), -1)
        return lines.select(
            trim_ws(parts[0]).alias("name"),
            trim_ws(F.element_at(parts, -1)).try_cast("int").alias("code"),
        )
    return number_lines(lines, "__pos").select(
        trim_ws("line").alias("name"), (F.col("__pos") - 1).cast("int").alias("code")
    )


def read_matrix(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A numeric text matrix as ``row_idx, col_idx, value`` (0-based), rows in file order."""
    lines = read_lines(spark, path, ordered=True).where(F.col("line") != "")
    pos = number_lines(lines, "__pos")
    return pos.select(
        (F.col("__pos") - 1).cast("int").alias("row_idx"),
        F.posexplode(F.split("line", _regex_quote(sep), -1)).alias("col_idx", "__v"),
    ).select("row_idx", F.col("col_idx").cast("int"), F.col("__v").cast("double").alias("value"))
