"""Labelled feature vectors, decision trees and scoring.

``assemble`` turns numeric columns (or an array column) into the ``label, features``
layout that ``pyspark.ml`` classifiers take; ``fit_tree`` trains a decision tree;
``score`` pairs each row's prediction with its label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, label: str, features: str | Sequence[str]) -> DataFrame:
    """``label`` (double) and ``features`` (vector) from an array column or numeric columns."""
    if isinstance(features, str):
        return df.select(
            F.col(label).cast("double").alias("label"),
            array_to_vector(F.col(features).cast("array<double>")).alias("features"),
        )
    vec = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return vec.transform(df.withColumn("label", F.col(label).cast("double"))).select(
        "label", "features"
    )


def fit_tree(df: DataFrame, seed: int = 11, **params) -> DecisionTreeClassificationModel:
    """A decision tree over ``label, features``; ``params`` go to the estimator."""
    return DecisionTreeClassifier(seed=seed, **params).fit(df)


def score(model, df: DataFrame) -> DataFrame:
    """``prediction, label`` for every row."""
    return model.transform(df).select("prediction", "label")
