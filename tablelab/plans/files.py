"""Jobs over folders of raw text files, as they lie before anything is loaded into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.plans.census import FIELD_COUNT, SEP
from tablelab.plans.ingest import ingest
from tablelab.session import run_dir
from tablelab.sources.text import read_corpus, read_delimited, read_headed_table, read_lines, read_lookup


def ingest_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all files below ``folder`` as typed tables, and report what was kept and rejected.

    The folder holds ``purchases`` and ``census`` with files of lines, the tab-separated tables
    ``characters``, ``episodes`` and ``places`` with a header, and ``posts`` with a file for each
    post in ``boards-<split>/<board>``. Tables and quarantine are those of ``ingest``.
    """
    sources = {
        "purchase_log": read_lines(spark, f"{folder}/purchases"),
        "census_lines": read_delimited(spark, f"{folder}/census", SEP).drop("fields"),
        "show_characters": read_headed_table(spark, f"{folder}/characters"),
        "show_episodes": read_headed_table(spark, f"{folder}/episodes"),
        "show_places": read_headed_table(spark, f"{folder}/places"),
        "board_posts": read_corpus(spark, f"{folder}/posts").select("path", "body"),
    }
    return ingest(spark, sources, out or run_dir(spark, "ingest"))


def full_census_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of all census lines below ``folder`` that have as many as they should."""
    return read_delimited(spark, folder, SEP, arity=FIELD_COUNT).select("fields")


def lookup_files(spark: SparkSession, genres: str, occupations: str) -> DataFrame:
    """Name and code of a file of ``name|code`` lines and one of names coded by their position."""
    found = [("genre", read_lookup(spark, genres, "|")), ("occupation", read_lookup(spark, occupations))]
    first, second = (table.select(F.lit(name).alias("list_name"), "name", "code") for name, table in found)
    return first.union(second)
