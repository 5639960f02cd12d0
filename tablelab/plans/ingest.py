"""One ingest for all raw text sources: typed tables, a shared quarantine and a count of both.

The sources are DataFrames of text, whether they come from tables or from files through
``tablelab.sources.text``. Every row is either kept, and written as a typed record, or
rejected, and written with the source's name, its text and the reason.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.fields import count_fields, parse_int, split_fields
from tablelab.plans import boards, census, characters, purchases
from tablelab.session import run_dir
from tablelab.sources.tables import load, load_as_text

#: The path of a post: ``boards-<split>``, the board and the document, none of them empty.
POST_PATH = r"\Aboards-[^/]+/[^/]+/[^/]+\z"


@dataclass(frozen=True)
class Source:
    """How rows of a source are judged (``reason`` is null for rows to keep) and typed."""

    reason: Callable[[], Column]
    typed: Callable[[DataFrame], DataFrame]


def _purchase_reason() -> Column:
    return purchases.rejection("line")


def _census_reason() -> Column:
    fields = F.coalesce(count_fields("line", census.SEP), F.lit(0))
    return F.when(
        fields != census.FIELD_COUNT,
        F.format_string(f"%d fields instead of {census.FIELD_COUNT}", fields),
    )


def _id_reason() -> Column:
    return F.when(parse_int("id", "bigint").isNull(), F.lit("id is not a 64-bit integer"))


def _post_reason() -> Column:
    named = F.coalesce(F.col("path").rlike(POST_PATH), F.lit(False))
    return F.when(~named, F.lit("path is not boards-<split>/<board>/<document>"))


def _with_integer_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("id", parse_int("id", "bigint"))


SOURCES = {
    "purchase_log": Source(
        _purchase_reason, lambda rows: purchases.valid_purchases(purchases.parse_purchases(rows))
    ),
    "census_lines": Source(
        _census_reason,
        lambda rows: census.to_records(rows.withColumn("fields", split_fields("line", census.SEP))),
    ),
    "show_characters": Source(
        _id_reason, lambda rows: characters.to_character_records(_with_integer_id(rows))
    ),
    "show_episodes": Source(_id_reason, _with_integer_id),
    "show_places": Source(_id_reason, _with_integer_id),
    "board_posts": Source(_post_reason, lambda rows: boards.corpus_columns(rows).drop("path")),
}


def ingest(spark: SparkSession, sources: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the rows of every source below ``out`` and report how many went where.

    Kept rows become the typed table ``out/<source>``. Rejected ones go to
    ``out/quarantine/source=<source>`` with their ``text``, the columns joined by tabs, and the
    ``reason``. Returns ``source``, ``rows_read``, ``rows_kept`` and ``rows_rejected``, one row
    per source, also for an empty one.
    """
    counts = []
    for name, rows in sources.items():
        source = SOURCES[name]
        kept, rejected = f"{out}/{name}", f"{out}/quarantine/source={name}"
        reason = source.reason()
        source.typed(rows.where(reason.isNull())).write.parquet(kept)
        text = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in rows.columns])
        rows.select(text.alias("text"), reason.alias("reason")).where("reason is not null").write.parquet(
            rejected
        )
        counts.append((name, rows.count(), *(spark.read.parquet(p).count() for p in (kept, rejected))))
    return spark.createDataFrame(
        counts, "source string, rows_read bigint, rows_kept bigint, rows_rejected bigint"
    )


def raw_source_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load all raw sources with their declared fields and types, and count kept and rejected rows.

    Tables go below ``out``, by default a fresh folder under the checkpoint root.
    """
    headed = ("show_characters", "show_episodes", "show_places")
    sources = {
        name: (load_as_text if name in headed else load)(spark, data_dir, name) for name in SOURCES
    }
    return ingest(spark, sources, out or run_dir(spark, "ingest"))


# DuckDB statement for tests. Fields are counted as the JVM splits them: trailing empty ones drop.
_ID = r"regexp_matches(regexp_replace(id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '^[+-]?[0-9]+$')"
RAW_SOURCE_INGEST_SQL = rf"""
WITH judged AS (
  SELECT 'purchase_log' AS source, len(f) >= 3 AND regexp_matches(
           regexp_replace(f[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
           '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$') AS kept
  FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM purchase_log)
  UNION ALL SELECT 'census_lines', len(string_split(regexp_replace(line, '(, )+$', ''), ', ')) = 15 FROM census_lines
  UNION ALL SELECT 'show_characters', {_ID} FROM show_characters
  UNION ALL SELECT 'show_episodes', {_ID} FROM show_episodes
  UNION ALL SELECT 'show_places', {_ID} FROM show_places
  UNION ALL SELECT 'board_posts', regexp_full_match(path, 'boards-[^/]+/[^/]+/[^/]+') FROM board_posts)
SELECT source, count(*)::BIGINT AS rows_read, count(*) FILTER (kept)::BIGINT AS rows_kept,
       count(*) FILTER (kept IS NOT TRUE)::BIGINT AS rows_rejected
FROM judged GROUP BY source
"""
