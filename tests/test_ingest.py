"""The ingest of raw sources: counts, typed tables and quarantine, from tables and from files."""

import os

import pytest

from tablelab.plans import  purchases
from tablelab.plans.ingest import RAW_SOURCE_INGEST_SQL, ingest, raw_source_ingest
from tablelab.sources.text import read_corpus, read_headed_table, read_lines


def test_sources_from_files(spark, tmp_path):
    """Made-up files of every kind, with lines that don't parse."""
    (tmp_path / "log.csv").write_text("ann,pen,1.5\nbob,pen\n\ncy,ink,n/a\n")
    (tmp_path / "places.tsv").write_text("id\tname\ttype\tdimension\n 7\tHill\t\tx\n99999999999999999999\tSea\t\t\nx\tBay\t\t\n")
    post = tmp_path / "posts" / "boards-train" / "maps"
    post.mkdir(parents=True)
    (post / "12").write_text("From: a\n\nhello\nworld")
    sources = {
        "purchase_log": read_lines(spark, str(tmp_path / "log.csv")),
        "show_places": read_headed_table(spark, str(tmp_path / "places.tsv")),
        "board_posts": read_corpus(spark, str(tmp_path / "posts")).select("path", "body"),
    }
    out = str(tmp_path / "out")
    assert {tuple(r) for r in ingest(spark, sources, out).collect()} == {
        ("purchase_log", 4, 1, 3), ("show_places", 3, 1, 2), ("board_posts", 1, 1, 0),
    }
    assert [tuple(r) for r in spark.read.parquet(f"{out}/show_places").collect()] == [(7, "Hill", None, "x")]
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert {(r.source, r.text.split("\t")[-1] if r.source == "purchase_log" else r.text) for r in rejected.collect()} == {
        ("purchase_log", "bob,pen"), ("purchase_log", ""), ("purchase_log", "cy,ink,n/a"),
        ("show_places", "99999999999999999999\tSea\t\t"), ("show_places", "x\tBay\t\t"),
    }


def test_empty_sources_are_reported(spark, tmp_path):
    empty = spark.createDataFrame([], "file_name string, line string")
    report = ingest(spark, {"purchase_log": empty, "census_lines": empty}, str(tmp_path / "out"))
    assert sorted(map(tuple, report.collect())) == [("census_lines", 0, 0, 0), ("purchase_log", 0, 0, 0)]
