"""k-means clustering that ends at a fixed point.

``pyspark.ml.clustering.KMeans`` (k-means|| start, distributed Lloyd steps) finds the
centres. Its last step moves the centres after assigning the points, so the returned
centres need not be the means of the points nearest to them. ``fit_kmeans`` continues
with Lloyd steps until the assignment no longer changes:
then every point is in the cluster of its nearest centre (ties to the lower number) and
every centre is the mean of its points. Each step is one pass with a k-row result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Clustering:
    centers: list[list[float]]
    iterations: int


def _sq_dist(features: Column, center: list[float]) -> Column:
    terms = [(features[i] - F.lit(float(c))) * (features[i] - F.lit(float(c))) for i, c in enumerate(center)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def assign(df: DataFrame, features: str, centers: list[list[float]],
           cluster: str = "cluster", distance: str | None = "distance") -> DataFrame:
    """Nearest centre (lowest number on ties) and, optionally, the Euclidean distance."""
    d2 = F.array(*[_sq_dist(F.col(features), c) for c in centers])
    out = df.withColumn("__d2", d2).withColumn(
        cluster, (F.array_position(F.col("__d2"), F.array_min(F.col("__d2"))) - 1).cast("int")
    )
    if distance:
        out = out.withColumn(distance, F.sqrt(F.array_min(F.col("__d2"))))
    return out.drop("__d2")


def _means(points: DataFrame, centers: list[list[float]]) -> dict[int, list[float]]:
    """The mean of the points nearest to each centre; centres without points are left out.

    Each task adds up its own points, so the shuffle gets one row per task and centre.
    """
    c = np.array(centers)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(c), dtype=np.int64), np.zeros(c.shape)
        for batch in batches:
            x = batch["__f"].flatten().to_numpy(zero_copy_only=False).reshape(-1, c.shape[1])
            # Added up in the order of ``assign``, so that equal distances are equal here too.
            d2 = np.zeros((len(x), len(c)))
            for i in range(c.shape[1]):
                d2 += (x[:, i, None] - c[:, i]) ** 2
            nearest = np.argmin(d2, axis=1)
            counts += np.bincount(nearest, minlength=len(c))
            np.add.at(sums, nearest, x)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"c": some.astype(np.int32), "n": counts[some], "s": sums[some].tolist()}
        )

    parts = points.mapInArrow(add_up, "c int, n bigint, s array<double>")
    totals = parts.groupBy("c").agg(
        F.sum("n").alias("n"), *[F.sum(F.col("s")[i]).alias(f"s{i}") for i in range(c.shape[1])]
    )
    return {r.c: [r[f"s{i}"] / r.n for i in range(c.shape[1])] for r in totals.collect()}


def fit_kmeans(
    df: DataFrame, features: str, k: int, seed: int = 7, max_iter: int = 100
) -> Clustering:
    """Centres of a k-means fixed point over ``features`` (an array of doubles).

    ``max_iter`` limits only the first fit. The steps after it go on until no centre moves by
    more than a ten-millionth; every step lowers the total squared distance, so they end.
    """
    points = df.select(F.col(features).cast("array<double>").alias("__f")).where(
        F.col("__f").isNotNull()
    )
    first = points.first()
    if first is None:
        return Clustering([], 0)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="__v").fit(
        points.select(array_to_vector("__f").alias("__v"))
    )
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    for steps in count():
        means = _means(points, centers)
        missing = [i for i in range(k) if i not in means]
        if missing:
            # Restart empty (or never started) clusters at the points farthest from their
            # centres; only as many rows as clusters are missing reach the driver.
            far = (
                assign(points, "__f", centers, "__c", "__d").select("__f", "__d").distinct()
                .orderBy(F.desc("__d")).limit(len(missing)).collect()
            )
            far = [[float(x) for x in r["__f"]] for r in far if r["__d"] > 0]
            if far:
                new = [means.get(i) for i in range(k)]
                for i, p in zip(missing, far):
                    new[i] = p
                centers = [c if c is not None else centers[i] for i, c in enumerate(new)
                           if c is not None or i < len(centers)]
                continue
        new = [means.get(i, centers[i]) for i in range(len(centers))]
        moved = max(abs(a - b) for c0, c1 in zip(centers, new) for a, b in zip(c0, c1))
        centers = new
        if moved <= 1e-7:
            return Clustering(centers, steps)
