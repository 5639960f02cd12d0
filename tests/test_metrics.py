"""Classifier metrics on small pairs, including a class that is only predicted and one
that is never predicted."""

import math

from tablelab.operators.metrics import class_metrics, confusion_matrix, summary_metrics


def _pairs(spark, pairs):
    return spark.createDataFrame([(float(p), float(l)) for p, l in pairs], "prediction double, label double")


def test_per_class_and_weighted(spark):
    df = _pairs(spark, [(0, 0), (0, 0), (1, 0), (1, 1), (3, 1), (0, 2)])
    got = {r.label: r for r in class_metrics(df).collect()}
    assert sorted(got) == [0.0, 1.0, 2.0]
    want = {0.0: (3, 2 / 3, 2 / 3, 2 / 3, 1 / 3), 1.0: (2, 0.5, 0.5, 0.5, 0.25), 2.0: (1, 0, 0, 0, 0)}
    for c, (sup, p, r, f, fpr) in want.items():
        g = got[c]
        assert g.support == sup
        for a, b in [(g.precision, p), (g.recall, r), (g.f1, f), (g.false_positive_rate, fpr)]:
            assert math.isclose(a, b, abs_tol=1e-12)
    s = summary_metrics(df).collect()[0]
    assert s.n == 6
    for a, b in [(s.accuracy, 0.5), (s.weighted_precision, 0.5), (s.weighted_recall, 0.5),
                 (s.weighted_f1, 0.5), (s.weighted_false_positive_rate, 0.25)]:
        assert math.isclose(a, b, abs_tol=1e-12)
    counts = {(r.label, r.prediction): r["count"] for r in confusion_matrix(df).collect()}
    assert counts[(1.0, 3.0)] == 1 and sum(counts.values()) == 6


def test_precision_differs_from_recall_and_single_class(spark):
    df = _pairs(spark, [(0, 0), (0, 1), (1, 1)])
    got = {r.label: r for r in class_metrics(df).collect()}
    assert math.isclose(got[0.0].precision, 0.5) and math.isclose(got[0.0].recall, 1.0)
    assert math.isclose(got[1.0].precision, 1.0) and math.isclose(got[1.0].recall, 0.5)
    one = _pairs(spark, [(0, 0), (1, 0)])
    r = class_metrics(one).collect()[0]
    assert r.false_positive_rate is None
    assert summary_metrics(one).collect()[0].weighted_false_positive_rate is None
    empty = _pairs(spark, [(0, 0)]).where("label > 5")
    s = summary_metrics(empty).collect()[0]
    assert s.n == 0 and s.accuracy is None
