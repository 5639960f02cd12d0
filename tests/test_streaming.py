"""Streaming jobs: final results equal the batch results, and restarts do not double count."""

import os
from datetime import datetime

import pytest

from tablelab.plans import purchases
from tablelab.streaming.purchases import purchase_stream_report, report_from_partials
from tablelab.session import session_settings
from tablelab.sources.tables import stream_reader
from tablelab.streaming.ratings import (
    RATING_SCHEMA,
    hourly_counts_stream,
    rating_stream_hourly_counts,
    rating_stream_watermark_counts,
)

from tablelab.streaming.scores import rating_stream_film_scores

from .oracle import assert_same, duck, rows_of_spark

from tablelab.streaming.ratings import HOURLY_COUNTS_SQL as HOURLY_SQL


def test_purchase_stream_matches_batch_and_restarts(spark, sf001, scratch_dir):
    work = os.path.join(scratch_dir, "pstream")
    first = rows_of_spark(purchase_stream_report(spark, sf001, work))
    assert_same(purchase_stream_report(spark, sf001, work), duck(sf001), purchases.PURCHASE_REPORT_SQL)
    assert rows_of_spark(purchase_stream_report(spark, sf001, work)) == first


def test_hourly_stream_counts_every_line(spark, sf001, scratch_dir):
    work = os.path.join(scratch_dir, "rstream")
    con = duck(sf001)
    con.execute("SET TimeZone = 'UTC'")
    assert_same(rating_stream_hourly_counts(spark, sf001, work), con, HOURLY_SQL)
    again = hourly_counts_stream(
        spark, stream_reader(spark, sf001, "ratings", RATING_SCHEMA), work)
    assert_same(again, con, HOURLY_SQL)


def test_purchase_stream_counts_new_files_once(spark, scratch_dir):
    from tablelab.streaming.purchases import LOG_SCHEMA, report_from_partials, run_purchase_stream

    # Made-up purchase files arriving in two steps.
    landing = os.path.join(scratch_dir, "landing")
    first = [("f1", "u1,pen,1.50"), ("f1", "u2,pen,1.50"), ("f1", "bad line")]
    second = [("f2", "u1,lamp,20.00"), ("f2", "u3,lamp,4.00"), ("f2", "u4,lamp,1,5")]
    spark.createDataFrame(first, LOG_SCHEMA).coalesce(1).write.parquet(f"{landing}/a")
    work = os.path.join(scratch_dir, "arrivals")

    def run():
        stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 1) \
            .parquet(f"{landing}/*/")
        run_purchase_stream(stream, f"{work}/out", f"{work}/checkpoint")
        return report_from_partials(spark, f"{work}/out").collect()[0]

    r = run()
    assert (r.purchases, r.users, r.top_product, r.top_count) == (2, 2, "pen", 2)
    spark.createDataFrame(second, LOG_SCHEMA).coalesce(1).write.parquet(f"{landing}/b")
    r = run()
    assert (r.purchases, r.users, r.top_product, r.top_count) == (5, 4, "lamp", 3)
    assert abs(r.revenue - 28.0) < 1e-9
    r = run()
    assert r.purchases == 5


def test_watermark_drops_exactly_the_late_lines(spark, scratch_dir):
    """Made-up rating files that arrive one after another."""
    data = os.path.join(scratch_dir, "late")
    work = os.path.join(scratch_dir, "late_stream")
    arrivals = [
        ["2024-05-01 10:10:00", "2024-05-01 10:50:00"],
        ["2024-05-03 12:00:00", "2024-05-01 10:20:00"],  # the second is late, but nothing later was known
        ["2024-05-02 10:30:00", "2024-05-02 12:30:00", "2024-05-03 12:40:00"],  # the first is over a day late
    ]
    for k, times in enumerate(arrivals):
        rows = [(k * 10 + i, 1, 1, 4) for i in range(len(times))]
        files = spark.createDataFrame(
            [(*row, datetime.fromisoformat(t)) for row, t in zip(rows, times)], RATING_SCHEMA)
        files.coalesce(1).write.mode("append").parquet(f"{data}/ratings.parquet")
        got = rating_stream_watermark_counts(spark, data, work)
    counts = {r.window_start.isoformat(): r.lines for r in got.collect()}
    assert counts == {
        "2024-05-01T10:00:00": 3, "2024-05-03T12:00:00": 2, "2024-05-02T12:00:00": 1}


def test_unreadable_partial_counts_are_an_error(spark, scratch_dir):
    out = os.path.join(scratch_dir, "broken")
    assert report_from_partials(spark, out).first().purchases == 0
    os.makedirs(f"{out}/partials/batch_id=0")
    with open(f"{out}/partials/batch_id=0/part-0.parquet", "w") as f:
        f.write("deliberately corrupted for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        report_from_partials(spark, out).collect()


def _rating_files(spark, folder, files):
    """Made-up ratings, one line to a file."""
    for i in range(files):
        row = (i, i, 1, 4, datetime(2024, 5, 1, i))
        spark.createDataFrame([row], RATING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/ratings.parquet")


@pytest.mark.parametrize("job", [rating_stream_hourly_counts, rating_stream_film_scores])
def test_small_files_share_a_micro_batch(spark, tmp_path, job):
    _rating_files(spark, tmp_path, 4)
    got = job(spark, str(tmp_path), str(tmp_path / "work")).collect()
    assert len(got) == (4 if job is rating_stream_hourly_counts else 1)
    assert [f for f in os.listdir(tmp_path / "work/checkpoint/commits") if f.isdigit()] == ["0"]


def test_hourly_state_has_a_part_per_core(spark, tmp_path):
    _rating_files(spark, tmp_path, 2)
    cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(cores + 5)}):
        assert rating_stream_watermark_counts(spark, str(tmp_path), str(tmp_path / "work")).count() == 2
    assert len([f for f in os.listdir(tmp_path / "work/checkpoint/state/0") if f.isdigit()]) == cores
