"""Principal components of an array column.

The mean is one ``Summarizer`` pass. Each partition then folds its rows into a centred
d-by-d Gram matrix with NumPy (Arrow batches, a few rows at a time) and emits it as d
rows; ``Summarizer.sum`` adds the partial rows per row index on the JVM. Only the summed
d-by-d matrix, whose size is fixed by the number of columns and not by the number of
rows, reaches the driver, where LAPACK finds its leading eigenvectors. Each component's
entry of largest magnitude is made positive (ties: the lowest index), so results are
reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.session import session_settings

# Rows folded into one partial Gram matrix before the partials are added. Folding so many rows
# of 2,500 columns takes about as long as moving one partial matrix.
ROWS_PER_PARTIAL = 2_000
# Rows that a task holds as a matrix of doubles at a time.
MATRIX_ROWS = 256
# Rows that Spark hands to a task at a time. Its own 10,000 take 100 MB at 2,500 whole numbers each.
FEW_ROWS = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(MATRIX_ROWS)}


def matrices(batches: Iterator[pa.RecordBatch], col: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows in small batches, each with its arrays in ``col`` as a matrix of doubles."""
    for batch in batches:
        for start in range(0, batch.num_rows, MATRIX_ROWS):
            part = batch.slice(start, MATRIX_ROWS)
            flat = part[col].flatten().to_numpy(zero_copy_only=False)
            yield part, flat.reshape(part.num_rows, -1).astype(float)


def _centered_gram(arrays: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    d = len(mean)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g = np.zeros((d, d))
        seen = False
        for _, x in matrices(batches, "__x"):
            x -= mean
            g += x.T @ x
            seen = True
        for start in range(0, d if seen else 0, MATRIX_ROWS):
            rows = g[start : start + MATRIX_ROWS]
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * d)
            i = pa.array(np.arange(start, start + len(rows), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([i, pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], ["i", "g"])

    # Every partition sends a full d-by-d partial, so the number of partitions follows
    # the rows rather than the input splits.
    parts = max(1, min(arrays.rdd.getNumPartitions(), math.ceil(n / ROWS_PER_PARTIAL)))
    partials = arrays.coalesce(parts).mapInArrow(partial, "i int, g array<double>")
    summed = partials.groupBy("i").agg(Summarizer.sum(array_to_vector("g")).alias("g"))
    with session_settings(arrays.sparkSession, FEW_ROWS):
        rows = summed.select("i", vector_to_array("g").alias("g")).toPandas()
    out = np.zeros((d, d))
    out[rows["i"].to_numpy()] = np.stack(rows["g"].to_numpy())
    return out


def principal_components(df: DataFrame, col: str, k: int = 10):
    """``(mean, components)``: the column means and a (d x k) array of unit-length,
    mutually orthogonal components of the sample covariance, by descending variance."""
    # Numbers travel to the tasks in their own type; whole numbers take half the room.
    arrays = df.select(F.col(col).alias("__x"))
    stats = arrays.select(
        Summarizer.mean(array_to_vector(F.col("__x").cast("array<double>"))).alias("m"), F.count(F.lit(1)).alias("n")
    ).first()
    n = stats["n"]
    mean = stats["m"].toArray()
    cov = _centered_gram(arrays, mean, n) / max(n - 1, 1)
    vals, vecs = np.linalg.eigh(cov)
    pc = np.array(vecs[:, np.argsort(vals)[::-1][:k]], copy=True)
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return mean, pc
