"""The purchase report kept current while purchase files keep arriving.

Raw purchase lines are read with Structured Streaming. Each micro-batch is parsed with
the batch rules (``plans.purchases``); its valid lines are reduced to one row per
(user, product) with a line count and money, and its invalid lines are quarantined. Both
are written under a folder named by the batch id, so a batch that is replayed after a
restart overwrites its own output instead of adding to it: with the source offsets kept
in the checkpoint, every line counts exactly once. The report is a small aggregate over
the per-batch partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.plans.purchases import invalid_purchases, parse_purchases
from tablelab.session import run_dir
from tablelab.sources.tables import path_exists, stream_reader

LOG_SCHEMA = "file_name string, line string"


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_purchases(batch).cache()
        partial = parsed.where("valid").groupBy("user", "product").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("price").alias("money")
        )
        partial.write.mode("overwrite").parquet(f"{out_dir}/partials/batch_id={batch_id}")
        invalid_purchases(parsed).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch_id={batch_id}"
        )
        parsed.unpersist()

    return write


def run_purchase_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Process every purchase line now available in ``stream`` and stop."""
    query = (
        stream.writeStream.foreachBatch(_write_batch(out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def report_from_partials(spark: SparkSession, out_dir: str) -> DataFrame:
    """Purchases, distinct buyers, revenue and the top product from the partial counts."""
    schema = "user string, product string, lines bigint, money double, batch_id bigint"
    if path_exists(spark, f"{out_dir}/partials"):
        partials = spark.read.schema(schema).parquet(f"{out_dir}/partials")
    else:
        # Nothing has arrived yet.
        partials = spark.createDataFrame([], schema)
    per_product = partials.groupBy("product").agg(
        F.sum("lines").alias("__n"), F.sum("money").alias("__rev")
    )
    totals = per_product.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum("__rev"), F.lit(0.0)).cast("double").alias("revenue"),
        F.min_by(F.col("product"), F.struct(-F.col("__n"), F.col("product"))).alias("top_product"),
        F.coalesce(F.max("__n"), F.lit(0)).cast("bigint").alias("top_count"),
    )
    users = partials.agg(F.count_distinct("user").alias("users"))
    # Both sides are global aggregates of exactly one row.
    return totals.crossJoin(users).select("purchases", "users", "revenue", "top_product", "top_count")


def purchase_stream_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the purchase log to completion and return the current report.

    Running again with the same ``work_dir`` resumes from its checkpoint, so lines that
    were already counted are not counted again.
    """
    work_dir = work_dir or run_dir(spark, "purchase_stream")
    stream = stream_reader(spark, data_dir, "purchase_log", LOG_SCHEMA, maxFilesPerTrigger=1)
    run_purchase_stream(stream, f"{work_dir}/out", f"{work_dir}/checkpoint")
    return report_from_partials(spark, f"{work_dir}/out")
