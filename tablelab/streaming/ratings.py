"""Hourly rating counts from the rating log read as a stream.

``hourly_counts_stream`` keeps every window open, so the final counts include every
line however late it arrives; the aggregation state lives in the checkpoint, and each
micro-batch rewrites the complete result table. ``watermarked_hourly_counts_stream``
drops lines that arrive more than a day behind the latest event time seen in earlier
micro-batches, which bounds the state kept for open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablelab.session import run_dir, session_settings
from tablelab.sources.tables import stream_reader

RATING_SCHEMA = "line_no bigint, user_id bigint, movie_id bigint, rating int, rated_at timestamp"
#: Size of the files that a micro-batch takes where the result doesn't depend on batches.
BATCH_BYTES = 1 << 30


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query whose state is small: a row per hour.

    Every part of the state is opened and saved in each micro-batch, so there is one per core.
    """
    parts = str(spark.sparkContext.defaultParallelism)
    with session_settings(spark, {"spark.sql.shuffle.partitions": parts}):
        return writer.start()


def _hourly(stream: DataFrame) -> DataFrame:
    return stream.groupBy(F.window("rated_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
    )


def _result(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("w.start").alias("window_start"),
        "lines",
        "rated",
        (F.col("rating_sum") / F.col("rated")).cast("double").alias("mean_rating"),
    )


def hourly_counts_stream(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Count lines per UTC hour of ``rated_at`` over everything now in ``stream``."""
    out = f"{work_dir}/result"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (
        _hourly(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
    )
    _start(spark, writer).awaitTermination()
    return _result(spark.read.parquet(out))


def rating_stream_hourly_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Hourly line counts, readable ratings and mean rating from the streamed log."""
    work_dir = work_dir or run_dir(spark, "rating_stream")
    stream = stream_reader(spark, data_dir, "ratings", RATING_SCHEMA, maxBytesPerTrigger=BATCH_BYTES)
    return hourly_counts_stream(spark, stream, work_dir)


def watermarked_hourly_counts_stream(
    spark: SparkSession, stream: DataFrame, work_dir: str, delay: str = "1 day"
) -> DataFrame:
    """Hourly counts that drop lines more than ``delay`` behind the latest event time.

    Updated windows of each micro-batch are appended under a folder named by the batch
    id (a replayed batch overwrites its own folder); the result is each window's latest
    update.
    """
    out = f"{work_dir}/updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}"
        )

    writer = (
        _hourly(stream.withWatermark("rated_at", delay))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
    )
    _start(spark, writer).awaitTermination()
    updates = spark.read.parquet(out)
    latest = Window.partitionBy("w").orderBy(F.desc("batch_id"))
    # One row per window and batch that touched it; windows are hours, not lines.
    return _result(
        updates.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1)
    )


def rating_stream_watermark_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Hourly counts from the streamed log without lines that arrive over a day late.

    Each file of the table is a micro-batch. Running again with the same ``work_dir`` takes
    only files that are new.
    """
    work_dir = work_dir or run_dir(spark, "rating_watermark")
    stream = stream_reader(spark, data_dir, "ratings", RATING_SCHEMA, maxFilesPerTrigger=1)
    return watermarked_hourly_counts_stream(spark, stream, work_dir)


# DuckDB statement for tests: the batch answer the stream must reach.
HOURLY_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, rated_at) AS window_start, count(*)::BIGINT AS lines,
       count(rating)::BIGINT AS rated, avg(rating) AS mean_rating
FROM ratings GROUP BY 1
"""
