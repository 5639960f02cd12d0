"""Clustering of integer vectors around centroids, with dictionaries of subvectors.

The vectors are encoded once, in chunks. Every dimension of a chunk gets a dictionary of its
distinct values, and neighbouring dimensions are joined into blocks of distinct subvectors for
as long as these stay few. A vector is then a list of small codes, from which it can be
restored exactly. In each round a chunk computes the distance of every distinct subvector to
the centroids once, and a vector's distances are sums over its codes. Chunks return a sum of
vectors per centroid, so nothing else moves between the rounds.

All arithmetic is on integers: the result does not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tablelab.llm.stored import stored

#: Vectors that share dictionaries. Codes of so many fit in 16 bits.
CHUNK = 32_768
#: Blocks are joined while there are at least this many vectors to each distinct subvector.
SHARING = 8
_CODES = "ids array<{kind}>, widths array<int>, values array<binary>, codes array<binary>"


def subvector_blocks(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Blocks of neighbouring dimensions: their distinct subvectors, and each vector's code.

    ``values[codes]`` of all blocks side by side is ``vectors`` again.
    """
    blocks = []
    for column in vectors.T:
        values, codes = np.unique(column, return_inverse=True)
        blocks.append((values[:, None], codes))
    joined = True
    while joined:
        joined, wider = False, []
        while blocks:
            values, codes = blocks.pop(0)
            if blocks:
                right, right_codes = blocks[0]
                pairs, pair_codes = np.unique(codes * len(right) + right_codes, return_inverse=True)
                if len(pairs) * SHARING <= len(codes):
                    values = np.hstack((values[pairs // len(right)], right[pairs % len(right)]))
                    codes, joined = pair_codes, True
                    blocks.pop(0)
            wider.append((values, codes))
        blocks = wider
    return blocks


def _encoded(vectors: DataFrame, dims: int, kind: str) -> DataFrame:
    """One row per chunk of ``vectors`` (``id`` and ``vector``), which all have ``dims`` components."""
    # Differences of components squared and summed over all dimensions must fit in 64 bits.
    limit = math.isqrt((2**63 - 1) // dims) // 2

    def chunk(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        flat = pc.list_flatten(table["vector"]).to_numpy()
        if len(flat) and max(int(flat.max()), -int(flat.min())) > limit:
            raise ValueError(f"a component is beyond {limit}; scale the vectors down")
        blocks = subvector_blocks(flat.reshape(-1, dims))
        columns = [
            table["id"].to_pylist(),
            [values.shape[1] for values, _ in blocks],
            [values.astype("<i8").tobytes() for values, _ in blocks],
            [codes.astype("<u2").tobytes() for _, codes in blocks],
        ]
        types = [pa.list_(table["id"].type), pa.list_(pa.int32()), *[pa.list_(pa.binary())] * 2]
        return pa.RecordBatch.from_arrays(
            [pa.array([c], t) for c, t in zip(columns, types)], ["ids", "widths", "values", "codes"]
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, CHUNK - rows)
                batch = batch.slice(part.num_rows)
                waiting.append(part)
                rows += part.num_rows
                if rows == CHUNK:
                    yield chunk(waiting)
                    waiting, rows = [], 0
        if rows:
            yield chunk(waiting)

    return vectors.mapInArrow(encode, _CODES.format(kind=kind))


def _assigned(row: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """The nearest centroid of each vector of a chunk, its squared distance, and the chunk's blocks."""
    total, blocks, start = 0, [], 0
    for width, values, codes in zip(row["widths"], row["values"], row["codes"]):
        values = np.frombuffer(values, "<i8").reshape(-1, width)
        codes = np.frombuffer(codes, "<u2").astype(np.intp)
        apart = values[:, None, :] - centroids[None, :, start : start + width]
        total = total + (apart * apart).sum(axis=2)[codes]
        blocks.append((values, codes))
        start += width
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(nearest)), nearest], blocks


def _sums(encoded: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Per centroid with vectors: how many it has, and their sum."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                nearest, _, blocks = _assigned(batch.slice(i, 1).to_pylist()[0], centroids)
                counts += np.bincount(nearest, minlength=k)
                parts = []
                for values, codes in blocks:
                    uses = np.bincount(nearest * len(values) + codes, minlength=k * len(values))
                    parts.append(uses.reshape(k, -1) @ values)
                sums += np.hstack(parts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(k), pa.int32()), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "total"],
        )

    partial = encoded.select("widths", "values", "codes").mapInArrow(
        add, "cluster int, n bigint, total array<bigint>"
    )
    return (
        partial.groupBy("cluster")
        .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(dims)]).alias("total"))
        .where("n > 0")
    )


def centroid_clusters(
    vectors: DataFrame,
    dims: int,
    clusters: int,
    rounds: int,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """The nearest of ``clusters`` centroids to each vector, after ``rounds`` rounds of k-means.

    ``vector_col`` holds arrays of integers. Those that are null, have a null component or not
    exactly ``dims`` components are left out. The centroids start as the vectors with the
    smallest SHA-256 of ``seed:id``, in that order; equal ids are ordered by their vectors,
    and null ids come last. A round assigns every vector to the nearest centroid, the first of
    equally near ones, and moves each centroid to the mean of its vectors, rounded down in each
    component. A centroid without vectors stays where it is.

    Returns two tables: per vector ``id_col``, ``cluster`` and the squared ``distance``, and per
    cluster that has vectors its final ``centroid``, the sum of its distances
    ``cluster_inertia``, and that of all clusters, ``inertia``. Repeated rows are vectors of
    their own. With fewer vectors than clusters there are as many centroids as vectors; an
    empty table gives empty results. Other columns are ignored. Components so large that a
    squared distance may not fit in 64 bits are an error.
    """
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector")).where(
        (F.size("vector") == dims) & ~F.exists("vector", lambda x: x.isNull())
    )
    kind = kept.schema["id"].dataType.simpleString()
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(lot.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dims)
    encoded = stored(_encoded(kept, dims, kind))
    for _ in range(rounds):
        moved = centroids.copy()
        for r in _sums(encoded, centroids).collect() if len(first) else ():
            moved[r["cluster"]] = [total // r["n"] for total in r["total"]]
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                nearest, distance, _ = _assigned(row.select(["widths", "values", "codes"]).to_pylist()[0], centroids)
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].flatten(), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                    ["id", "cluster", "distance"],
                )

    assigned = stored(encoded.mapInArrow(assign, f"id {kind}, cluster int, distance bigint"))
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    found = vectors.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in sorted(inertia)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    return assigned.withColumnRenamed("id", id_col), found
