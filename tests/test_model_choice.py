"""Choosing a tree over shared folds, and judging recommendations on held-out ratings."""

import os
import random

import pytest
from tablelab.plans.census import census_tree_tuning


def test_tree_tuning_agrees_with_its_predictions(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    rows = census_tree_tuning(spark, sf0001, predictions_to=out).collect()
    assert {(r.impurity, r.max_depth) for r in rows} == {(i, d) for i in ("entropy", "gini") for d in (2, 5, 10)}
    validated = spark.read.parquet(f"{out}/validation").collect()
    for r in rows:
        mine = [p for p in validated if (p.impurity, p.max_depth) == (r.impurity, r.max_depth)]
        assert len(mine) == len(validated) / 6
        assert r.validation_accuracy == pytest.approx(sum(p.label == p.prediction for p in mine) / len(mine))
    [chosen] = [r for r in rows if r.chosen]
    assert chosen == min(rows, key=lambda r: (-r.validation_accuracy, r.max_depth, r.impurity))
    tested = spark.read.parquet(f"{out}/test").collect()
    assert chosen.test_accuracy == pytest.approx(sum(p.label == p.prediction for p in tested) / len(tested))
    assert all(r.test_accuracy is None for r in rows if not r.chosen)
