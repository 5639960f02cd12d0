"""Classifier evaluation from (label, prediction) pairs.

Everything is derived from the confusion counts, a table with at most classes-squared
rows, so the only pass over the scored data is one grouped count.

For class ``c`` among ``n`` pairs: precision is ``tp / predicted`` (0 when ``c`` is never
predicted), recall is ``tp / support``, the false-positive rate is
``(predicted - tp) / (n - support)`` (null when every pair has label ``c``) and the
F-measure is ``(1 + b^2) P R / (b^2 P + R)`` (0 when both are 0). Classes are the labels
that occur; a class that is only predicted has no metrics but still lowers accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_matrix(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Count of pairs per (label, prediction) that occurs."""
    return df.groupBy(
        F.col(label).cast("double").alias("label"),
        F.col(prediction).cast("double").alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("count"))


def _per_class(cm: DataFrame) -> DataFrame:
    """(class, support, predicted, tp) for every class seen as a label or a prediction.

    Each confusion cell counts once as an actual class and once as a predicted class, so
    one grouping gives all three counts with no join.
    """
    roles = F.explode(F.array(
        F.struct(F.col("label").alias("c"), F.col("count").alias("actual"),
                 F.lit(0).cast("bigint").alias("pred"),
                 F.when(F.col("label") == F.col("prediction"), F.col("count"))
                 .otherwise(0).alias("hit")),
        F.struct(F.col("prediction").alias("c"), F.lit(0).cast("bigint").alias("actual"),
                 F.col("count").alias("pred"), F.lit(0).cast("bigint").alias("hit")),
    ))
    return cm.select(roles.alias("r")).groupBy(F.col("r.c").alias("label")).agg(
        F.sum("r.actual").alias("support"),
        F.sum("r.pred").alias("predicted"),
        F.sum("r.hit").alias("tp"),
    )


def class_metrics_from_counts(cm: DataFrame, beta: float = 1.0) -> DataFrame:
    """Per-label support, precision, recall, false-positive rate and F-measure."""
    per = _per_class(cm)
    # One row per class: a handful of rows, so one window over them is small.
    n = F.sum("support").over(Window.partitionBy())
    b2 = float(beta) ** 2
    precision = F.when(F.col("predicted") == 0, F.lit(0.0)).otherwise(
        F.col("tp") / F.col("predicted")
    )
    recall = F.col("tp") / F.col("support")
    fpr = F.when(F.col("n") == F.col("support"), F.lit(None).cast("double")).otherwise(
        (F.col("predicted") - F.col("tp")) / (F.col("n") - F.col("support"))
    )
    out = per.withColumn("n", n).where(F.col("support") > 0).select(
        "label",
        F.col("support").cast("bigint").alias("support"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        fpr.cast("double").alias("false_positive_rate"),
        F.col("tp"),
    )
    f = F.when((F.col("precision") == 0) & (F.col("recall") == 0), F.lit(0.0)).otherwise(
        (1 + b2) * F.col("precision") * F.col("recall")
        / (b2 * F.col("precision") + F.col("recall"))
    )
    return out.withColumn("f1", f)


def class_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", beta: float = 1.0
) -> DataFrame:
    return class_metrics_from_counts(confusion_matrix(df, label, prediction), beta).drop("tp")


def summary_metrics_from_counts(cm: DataFrame, beta: float = 1.0) -> DataFrame:
    """One row: n, accuracy and support-weighted precision, recall, F-measure and FPR.

    Every correct pair has a label class, so accuracy is the sum of the classes' true
    positives over n, and the whole row is one aggregate over the per-class rows.
    """
    per_class = class_metrics_from_counts(cm, beta)
    agg = per_class.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("hits"),
        F.sum(F.col("support") * F.col("precision")).alias("wp"),
        F.sum(F.col("support") * F.col("recall")).alias("wr"),
        F.sum(F.col("support") * F.col("f1")).alias("wf"),
        F.sum(F.col("support") * F.col("false_positive_rate")).alias("wfpr"),
        F.max(F.col("false_positive_rate").isNull().cast("int")).alias("fpr_missing"),
    )
    n = F.col("n")
    ok = F.coalesce(n, F.lit(0)) > 0
    return agg.select(
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n"),
        F.when(ok, F.col("hits") / n).cast("double").alias("accuracy"),
        F.when(ok, F.col("wp") / n).cast("double").alias("weighted_precision"),
        F.when(ok, F.col("wr") / n).cast("double").alias("weighted_recall"),
        F.when(ok, F.col("wf") / n).cast("double").alias("weighted_f1"),
        F.when(ok & (F.col("fpr_missing") == 0), F.col("wfpr") / n)
        .cast("double")
        .alias("weighted_false_positive_rate"),
    )


def summary_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", beta: float = 1.0
) -> DataFrame:
    return summary_metrics_from_counts(confusion_matrix(df, label, prediction), beta)


def metric_rows(summary: DataFrame) -> DataFrame:
    """The summary row as (metric, value) rows, without ``n``."""
    names = [
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
        "weighted_false_positive_rate",
    ]
    return summary.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in names])
        ).alias("m")
    ).select("m.metric", "m.value")


# The same formulas as DuckDB SQL over a relation ``pairs(label, prediction)``.
CLASS_METRICS_SQL = """
WITH cm AS (SELECT label, prediction, count(*) AS c FROM pairs GROUP BY ALL),
tot AS (SELECT sum(c) AS n FROM cm),
pl AS (SELECT label, sum(c) AS support, coalesce(sum(CASE WHEN label = prediction THEN c END), 0) AS tp
       FROM cm GROUP BY label),
pp AS (SELECT prediction, sum(c) AS predicted FROM cm GROUP BY prediction),
m AS (
  SELECT pl.label, pl.support, pl.tp, coalesce(pp.predicted, 0) AS predicted, tot.n
  FROM pl LEFT JOIN pp ON pl.label = pp.prediction CROSS JOIN tot
),
v AS (
  SELECT label::DOUBLE AS label, support::BIGINT AS support,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
         (tp / support)::DOUBLE AS recall,
         CASE WHEN n = support THEN NULL ELSE (predicted - tp) / (n - support) END::DOUBLE
           AS false_positive_rate
  FROM m
)
SELECT *, CASE WHEN precision = 0 AND recall = 0 THEN 0.0
               ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM v
"""

SUMMARY_METRICS_SQL = f"""
WITH cls AS ({CLASS_METRICS_SQL}),
o AS (SELECT count(*) AS n, sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS hits FROM pairs),
w AS (SELECT sum(support * precision) AS wp, sum(support * recall) AS wr, sum(support * f1) AS wf,
             sum(support * false_positive_rate) AS wfpr,
             max(CASE WHEN false_positive_rate IS NULL THEN 1 ELSE 0 END) AS miss FROM cls)
SELECT n::BIGINT AS n,
       CASE WHEN n > 0 THEN hits / n END::DOUBLE AS accuracy,
       CASE WHEN n > 0 THEN wp / n END::DOUBLE AS weighted_precision,
       CASE WHEN n > 0 THEN wr / n END::DOUBLE AS weighted_recall,
       CASE WHEN n > 0 THEN wf / n END::DOUBLE AS weighted_f1,
       CASE WHEN n > 0 AND miss = 0 THEN wfpr / n END::DOUBLE AS weighted_false_positive_rate
FROM o CROSS JOIN w
"""
