"""Film scores kept current while the rating log streams in, in any order.

A rater's rating of a film counts until one from a later line arrives. The state of the stream
is the line that counts for every user and film; it lies on disk and not in the executors' memory.

Each micro-batch writes a new version of the table of scores, named by its number, from the
whole state. A batch that is repeated after a failure writes the same version again, so stopping
and restarting neither loses nor doubles a line.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.session import run_dir, session_settings
from tablelab.sources.tables import stream_reader
from tablelab.streaming.ratings import BATCH_BYTES, RATING_SCHEMA

SCORE_SCHEMA = "movie_id bigint, raters bigint, rating_sum bigint, last_line_no bigint"


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the versions in ``folder``, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.split("=")[1]) for n in names if re.fullmatch(r"version=\d+", n))


def film_scores_stream(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Bring the table of film scores below ``work_dir`` up to date with ``stream``, and return it."""
    scores = f"{work_dir}/scores"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("raters"),
            F.sum("rating").alias("rating_sum"),
            F.max("last_line_no").alias("last_line_no"),
        ).write.mode("overwrite").parquet(f"{scores}/version={batch_id}")

    # Separate fields of fixed size are kept in a hash table; a struct would need sorting.
    counting = (
        stream.where("rating is not null")
        .groupBy("user_id", "movie_id")
        .agg(F.max_by("rating", "line_no").alias("rating"), F.max("line_no").alias("last_line_no"))
    )
    writer = (
        counting.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
    )
    with session_settings(spark, STATE_ON_DISK):
        query = writer.start()
    query.awaitTermination()
    versions = _versions(spark, scores)
    if versions:
        table = spark.read.schema(SCORE_SCHEMA).parquet(f"{scores}/version={versions[-1]}")
    else:
        table = spark.createDataFrame([], SCORE_SCHEMA)
    mean = (F.col("rating_sum") / F.col("raters")).alias("mean_rating")
    return table.select("movie_id", "raters", mean, "last_line_no")


def rating_stream_film_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Raters, mean rating and latest counting line of every film, from the streamed log.

    Running again with the same ``work_dir`` takes only files that are new.
    """
    stream = stream_reader(spark, data_dir, "ratings", RATING_SCHEMA, maxBytesPerTrigger=BATCH_BYTES)
    return film_scores_stream(spark, stream, work_dir or run_dir(spark, "film_scores"))


# DuckDB statement for tests: the batch answer the stream must reach.
FILM_SCORES_SQL = """
WITH newest AS (SELECT movie_id, user_id, arg_max(rating, line_no) AS rating, max(line_no) AS line_no
                FROM ratings WHERE rating IS NOT NULL GROUP BY ALL)
SELECT movie_id, count(*)::BIGINT AS raters, avg(rating) AS mean_rating, max(line_no) AS last_line_no
FROM newest GROUP BY movie_id
"""
