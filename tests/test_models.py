"""Fitted models: laws from the job descriptions, and brute-force cross-checks."""

import math
import os

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablelab.models import components
from tablelab.models.clustering import fit_kmeans
from tablelab.plans import census, faces

from .conftest import data_root
from .oracle import duck


def _majority_share(labels):
    ones = sum(1 for x in labels if x == 1.0)
    return max(ones, len(labels) - ones) / len(labels)


def test_tree_predictions_and_evaluation(spark, sf001, scratch_dir):
    vectors = census.census_feature_vectors(spark, sf001)
    test_rows = vectors.where(F.col("source_file") == census.TEST_FILE).count()
    pred = census.census_tree_predictions(spark, sf001).collect()
    assert len(pred) == test_rows
    share = _majority_share([r.label for r in pred])
    acc = sum(1 for r in pred if r.label == r.prediction) / len(pred)
    assert acc >= share + 0.05
    for job in (census.census_tree_evaluation, census.census_income_forest):
        out = os.path.join(scratch_dir, job.__name__)
        metrics = {r.metric: r.value for r in job(spark, sf001, out).collect()}
        written = spark.read.parquet(out).collect()
        pairs = [(r.label, r.prediction) for r in written]
        n = len(pairs)
        assert math.isclose(metrics["accuracy"], sum(1 for a, b in pairs if a == b) / n)
        assert metrics["accuracy"] >= _majority_share([a for a, _ in pairs]) + 0.05
        # Weighted recall equals accuracy when every prediction is a label.
        assert math.isclose(metrics["weighted_recall"], metrics["accuracy"], rel_tol=1e-9)


def test_feature_vectors_use_dictionary_codes(spark, sf001):
    codes = {(r.field_name, r.value): r.code for r in census.census_dictionaries(spark, sf001).collect()}
    con = duck(sf001)
    recs = con.execute(f"SELECT * FROM ({census.CENSUS_FIELDS_SQL}) WHERE len(f) = 15").fetchall()
    want = []
    for _, line, f in recs:
        try:
            nums = [float(int(f[i])) for i in (0, 2, 4, 10, 11, 12)]
        except ValueError:
            continue
        cats = [codes[(n, f[i])] for n, i in zip(census.CATEGORY_FIELDS, (1, 3, 5, 6, 7, 8, 9, 13))]
        label = 1.0 if (f[14][:-1] if f[14].endswith(".") else f[14]) == ">50K" else 0.0
        want.append((label, tuple(nums + [float(c) for c in cats])))
    got = [(r.label, tuple(r.features)) for r in census.census_feature_vectors(spark, sf001).collect()]
    assert sorted(got) == sorted(want)


def _check_fixed_point(rows, centers):
    pts = np.array([r[0] for r in rows], dtype=float)
    cl = np.array([r[1] for r in rows])
    c = np.array(centers)
    d2 = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    assert (np.argmin(d2, axis=1) == cl).all()
    for j in set(cl.tolist()):
        assert np.allclose(pts[cl == j].mean(axis=0), c[j], atol=1e-6)


def test_anomaly_scores_ranked(spark, sf001):
    out = census.census_anomaly_scores(spark, sf001).collect()
    assert [r.rank for r in out] == list(range(1, len(out) + 1))
    assert len(out) == 100
    keys = [(-r.score, r.line) for r in out]
    assert keys == sorted(keys)
    # The centres and scores once more, from the feature vectors in NumPy.
    vectors = census.census_feature_vectors(spark, sf001).collect()
    x = np.array([r.features for r in vectors])[:, : len(census.NUMERIC_FIELDS)]
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    table = spark.createDataFrame([(row.tolist(),) for row in z], "z array<double>").repartition(8)
    centers = np.array(fit_kmeans(table, "z", 10).centers)
    distances = np.sqrt(((z[:, None] - centers) ** 2).sum(axis=2))
    nearest = distances.argmin(axis=1)
    for j in range(10):
        assert np.allclose(z[nearest == j].mean(axis=0), centers[j], atol=1e-6)


def test_face_components_match_numpy(spark, sf001, scratch_dir):
    rows = duckdb.sql(f"SELECT image_id, pixels FROM '{sf001}/face_images.parquet'").fetchall()
    usable = {i: p for i, p in rows if p is not None and len(p) == 2500 and None not in p}
    x = np.array(list(usable.values()), dtype=float)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:10]]
    for j in range(10):
        i = int(np.argmax(np.abs(top[:, j])))
        if top[i, j] < 0:
            top[:, j] *= -1
    out = os.path.join(scratch_dir, "components")
    got = np.zeros((2500, 10))
    for r in faces.face_component_loadings(spark, sf001, out).collect():
        got[r.pixel_index, r.component] = r.loading
    assert np.allclose(got, top, atol=1e-6)
    text = spark.read.text(out).collect()
    assert len(text) == 2500
    grid = faces.eigenface_grids(spark, sf001)
    assert grid.count() == 25000
    proj = faces.face_projections(spark, sf001).collect()
    scores = np.zeros((len(usable), 10))
    ids = {i: k for k, i in enumerate(usable)}
    for r in proj:
        scores[ids[r.image_id], r.component] = r.score
    want = (x - x.mean(axis=0)) @ top
    assert np.allclose(scores, want, atol=1e-6)


def test_tree_predictions_do_not_parse_the_lines_again(spark, sf0001):
    assert census.census_tree_predictions(spark, sf0001).inputFiles() == []


def test_images_are_taken_a_few_at_a_time():
    """Made-up images of three pixels."""
    pixels = pa.array([[i, 1, 2] for i in range(600)], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([pixels], ["pixels"])
    taken = [x for _, x in components.matrices(iter([batch]), "pixels")]
    assert max(map(len, taken)) <= components.MATRIX_ROWS
    assert np.concatenate(taken).tolist() == pixels.to_pylist()


def test_images_are_handed_over_a_few_at_a_time(spark, monkeypatch):
    """Made-up images of three pixels."""
    setting, held = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    before = spark.conf.get(setting)
    saved = faces.checkpointed
    monkeypatch.setattr(faces, "checkpointed", lambda df: held.append(int(spark.conf.get(setting))) or saved(df))
    images = spark.createDataFrame([(i, [i, 0, 1]) for i in range(600)], "image_id bigint, pixels array<int>")
    scores = faces.project(images, np.array([1.0, 0.0, 0.0]), np.eye(3)[:, :1]).collect()
    assert {r.image_id: r.score for r in scores} == {i: i - 1.0 for i in range(600)}
    assert held == [256] and spark.conf.get(setting) == before


def test_census_lines_are_split_once(spark, sf001):
    plan = census.census_feature_vectors(spark, sf001)._jdf.queryExecution().optimizedPlan()
    branches = str(plan.toString()).count("Relation [")
    assert 0 < str(plan.toString()).count("split(") <= branches
