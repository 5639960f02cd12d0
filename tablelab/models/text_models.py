"""Text models over post terms: a naive Bayes classifier and latent semantic analysis
(truncated SVD of the TF-IDF matrix).

The classifier is a table of terms, so no vocabulary is built on the driver and every term
counts for itself. The SVD uses ``RowMatrix.computeSVD``: for a large term space it runs
ARPACK with distributed matrix-vector products, keeping only vectors over terms on the
driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.mllib.linalg import Vectors as MLlibVectors
from pyspark.mllib.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.models.recommend import dense_ids
from tablelab.operators.skew import join_groups
from tablelab.session import checkpointed


_EQUAL = 1e-9


def classify_by_terms(
    learned: DataFrame,
    asked: DataFrame,
    doc: str,
    label: str,
    term: str,
    count: str,
    smoothing: float = 0.1,
) -> DataFrame:
    """Multinomial naive Bayes: (``doc``, ``predicted_label``) for the documents of ``asked``.

    Both tables have one row per document and term with its count; ``learned`` also has the
    document's label. A document without terms has one row with a null term. Terms that were
    never learned do not count. Equal scores go to the greater label.
    """
    counts = learned.groupBy(label, term).agg(F.sum(count).alias("n")).where(F.col(term).isNotNull())
    sizes = {r[label]: r.n for r in counts.groupBy(label).agg(F.sum("n").alias("n")).collect()}
    priors = {r[label]: r.n for r in learned.groupBy(label).agg(F.count_distinct(doc).alias("n")).collect()}
    vocabulary = counts.agg(F.count_distinct(term)).first()[0]
    # What a label gains when a term is seen, over a term that it never had.
    gains = counts.groupBy(term).agg(
        F.map_from_entries(
            F.collect_list(F.struct(label, F.log(F.col("n") / smoothing + 1)))
        ).alias("gains")
    )
    known = join_groups(asked.where(F.col(term).isNotNull()), gains, [term])
    sums = known.groupBy(doc).agg(
        F.sum(count).alias("__terms"),
        *[F.sum(F.col(count) * F.coalesce(F.col("gains")[name], F.lit(0.0))).alias(f"__{i}")
          for i, name in enumerate(priors)],
    )
    scores = [
        F.struct(
            (
                math.log(n)
                + F.coalesce("__terms", F.lit(0))
                * math.log(smoothing / (sizes.get(name, 0) + smoothing * max(1, vocabulary)))
                + F.coalesce(f"__{i}", F.lit(0.0))
            ).alias("score"),
            F.lit(name).alias("label"),
        )
        for i, (name, n) in enumerate(priors.items())
    ]
    best = F.array_max(F.array(*scores))["label"] if scores else F.lit(None).cast("string")
    return asked.select(doc).distinct().join(sums, doc, "left").select(doc, best.alias("predicted_label"))


def lsa_concepts(weights: DataFrame, doc: str, term: str, weight: str, k: int = 10, top: int = 10):
    """The ``k`` largest singular values of the doc-by-term weight matrix, and for each
    concept the ``top`` terms with the largest loadings (sign fixed so that the entry of
    largest magnitude is positive; ties by term).

    Returns a list of (concept, singular_value, rank, term, loading).
    """
    ids = checkpointed(dense_ids(weights, term, "__tid"))
    n_terms = ids.count()
    rows = (
        weights.join(ids, term)
        .groupBy(doc)
        .agg(F.array_sort(F.collect_list(F.struct("__tid", weight))).alias("e"))
    )
    sparse = F.udf(lambda ids, values: MLlibVectors.sparse(n_terms, ids, values), VectorUDT())
    # Every step of the decomposition reads all vectors, so they are made once and kept.
    vectors = rows.select(sparse("e.__tid", F.col(f"e.{weight}").cast("array<double>"))).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    svd = RowMatrix(vectors, numCols=n_terms).computeSVD(min(k, n_terms), computeU=False)
    vectors.unpersist()
    sigma = svd.s.toArray()
    v = np.array(svd.V.toArray(), copy=True)
    out = []
    picks = {}
    for c in range(v.shape[1]):
        col = v[:, c]
        i = int(np.argmax(np.abs(col)))
        if col[i] < 0:
            col = -col
        v[:, c] = col
        # Loadings that differ only in their last digits are equal; all that may be among the
        # first are kept, and settled by term.
        least = np.sort(col)[-min(top, len(col))]
        picks[c] = np.flatnonzero(col >= least - _EQUAL)
    wanted = sorted({int(i) for o in picks.values() for i in o})
    chosen = ids.sparkSession.createDataFrame([(i,) for i in wanted], "__tid int")
    names = {r["__tid"]: r[term] for r in ids.join(chosen, "__tid").collect()}
    for c, order in picks.items():
        ranked = sorted(
            ((-float(v[i, c]), names[int(i)]) for i in order),
            key=lambda pair: (round(pair[0] / _EQUAL), pair[1]),
        )[:top]
        for rank, (neg, name) in enumerate(ranked, start=1):
            out.append((c, float(sigma[c]), rank, name, -neg))
    return out
