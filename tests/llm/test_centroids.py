"""Clusters of integer vectors against a plain k-means in Python."""

import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from tablelab.llm import centroids, queries
from tablelab.llm.centroids import centroid_clusters, subvector_blocks


def plain_clusters(rows, clusters, rounds, seed):
    """``rows`` are (id, vector). Per row its cluster and distance, and the final centroids."""
    lots = [(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in rows]
    centers = [v for _, v in sorted(lots)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centers))

    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, vs in members.items():
            centers[k] = [sum(column) // len(vs) for column in zip(*vs)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in rows], centers


@pytest.mark.parametrize("chunk", [32_768, 17])
def test_same_as_plain_clustering(spark, monkeypatch, chunk):
    rng = random.Random(4)
    monkeypatch.setattr(centroids, "CHUNK", chunk)
    rows = [(i, [rng.randint(-9, 9) + 20 * (i % 3) for _ in range(5)]) for i in range(300)]
    rows += [(1000 + i, [7, 7, 7, 7, 7]) for i in range(150)] + [rows[0]] * 3
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<int>, cluster string")
    vectors, found = centroid_clusters(table.repartition(4), dims=5, clusters=6, rounds=4, seed=9)
    want, centers = plain_clusters(rows, 6, 4, 9)
    assert sorted(map(tuple, vectors.collect())) == sorted(want)
    for r in found.collect():
        assert r.centroid == centers[r.cluster]
        assert r.cluster_inertia == sum(d for _, k, d in want if k == r.cluster)
        assert r.inertia == sum(d for *_, d in want)


def test_odd_vectors_are_left_out_and_few_vectors_suffice(spark):
    rows = [(1, [1, 2]), (2, None), (3, [1]), (4, [1, None]), (5, []), (None, [5, 5]), (6, [1, 2, 3])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    vectors, found = centroid_clusters(table, dims=2, clusters=8, rounds=3)
    assert {tuple(r) for r in vectors.collect()} == {(1, 0, 0), (None, 1, 0)}
    assert found.count() == 2
    vectors, found = centroid_clusters(table.limit(0), dims=2, clusters=8, rounds=3)
    assert vectors.count() == found.count() == 0


def test_distances_beyond_64_bits_are_an_error(spark):
    table = spark.createDataFrame([(1, [2**40, 0])], "vec_id long, embedding array<long>")
    with pytest.raises(PythonException, match="scale the vectors down"):
        centroid_clusters(table, dims=2, clusters=1, rounds=1)


def test_blocks_restore_the_vectors_and_join_when_subvectors_repeat():
    rng = np.random.default_rng(1)
    copies = np.repeat(rng.integers(-99, 99, (4, 6)), 50, axis=0)
    assert [v.shape for v, _ in subvector_blocks(copies)] == [(4, 6)]
    for vectors in (copies, rng.integers(-99, 99, (500, 6)), copies[:1]):
        blocks = subvector_blocks(vectors)
        assert (np.hstack([values[codes] for values, codes in blocks]) == vectors).all()


def test_embeddings_query(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "embeddings.parquet")).to_pylist()
    kept = [
        (r["vec_id"], np.floor(np.array(r["embedding"], np.float64) * 1024).astype(int).tolist())
        for r in rows
        if r["embedding"] is not None and len(r["embedding"]) == 64 and np.isfinite(r["embedding"]).all()
    ]
    want, centers = plain_clusters(kept, 8, 10, 3)
    total = sum(d for *_, d in want)
    inertia = {k: sum(d for _, c, d in want if c == k) for k in range(8)}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    assert sorted(map(tuple, queries.embedding_clusters(spark, sf001).collect())) == sorted(
        (i, k, d, inertia[k], total, digests[k]) for i, k, d in want
    )
