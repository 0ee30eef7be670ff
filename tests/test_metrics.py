"""Confusion counts and the figures derived from them."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from moodlens.operators import audit
from moodlens.plans.training import weighted_f1_value


def rows_from_counts(model, tp, fp, fn, tn):
    return ([(model, 1.0, 1.0)] * tp + [(model, 0.0, 1.0)] * fp
            + [(model, 1.0, 0.0)] * fn + [(model, 0.0, 0.0)] * tn)


@pytest.fixture(scope="module")
def scored(spark):
    rows = rows_from_counts("lr", 60, 9, 14, 18) + rows_from_counts("rf", 62, 22, 7, 10)
    return spark.createDataFrame(rows, "model string, label double, prediction double")


def test_stream_figures_from_counts(scored):
    rep = {r.model: r for r in audit.binary_report(
        audit.confusion_counts(scored, ["model"])).collect()}
    lr, rf = rep["lr"], rep["rf"]
    assert (lr.tp, lr.fp, lr.fn, lr.tn) == (60, 9, 14, 18)
    # Truncated to four places: precision, recall, F1 and accuracy of the two count sets.
    trunc = lambda x: math.floor(x * 10_000) / 10_000
    assert [trunc(lr.f1), trunc(lr.precision), trunc(lr.recall), trunc(lr.accuracy)] == [0.8391, 0.8695, 0.8108, 0.7722]
    assert [trunc(rf.f1), trunc(rf.precision), trunc(rf.recall), trunc(rf.accuracy)] == [0.8104, 0.7380, 0.8985, 0.7128]
    assert round(lr.weighted_f1, 6) == 0.777945 and round(rf.weighted_f1, 6) == 0.682998
    assert round(lr.f1, 6) == 0.839161


def test_weighted_f1_equals_mllib_evaluator(scored):
    ev = MulticlassClassificationEvaluator(metricName="f1")
    rep = {r.model: r.weighted_f1 for r in audit.binary_report(
        audit.confusion_counts(scored, ["model"])).collect()}
    for m in ("lr", "rf"):
        assert math.isclose(rep[m], ev.evaluate(scored.filter(F.col("model") == m)), abs_tol=1e-12)
    assert math.isclose(weighted_f1_value(60, 9, 14, 18), rep["lr"], abs_tol=1e-12)


def test_edge_cases(spark):
    empty = spark.createDataFrame([], "model string, label double, prediction double")
    assert audit.confusion_counts(empty, ["model"]).count() == 0
    one_class = spark.createDataFrame(rows_from_counts("x", 5, 0, 0, 0), "model string, label double, prediction double")
    r = audit.binary_report(audit.confusion_counts(one_class, ["model"])).first()
    assert (r.precision, r.recall, r.f1, r.accuracy, r.weighted_f1) == (1.0, 1.0, 1.0, 1.0, 1.0)
    no_pos = spark.createDataFrame(rows_from_counts("x", 0, 0, 3, 2), "model string, label double, prediction double")
    r = audit.binary_report(audit.confusion_counts(no_pos, ["model"])).first()
    assert (r.precision, r.recall, r.f1) == (0.0, 0.0, 0.0)
    assert math.isclose(r.weighted_f1, 0.4 * (2 * 2 / (2 * 2 + 3)))


def test_hand_label_reduction(spark):
    # Made-up submissions: rater a resubmits (latest valid wins, an invalid later
    # one is ignored), raters disagree on line 2, line 3 has only junk.
    ts = lambda m: f"2026-01-26 00:{m:02d}:00"
    labels = spark.createDataFrame([
        (1, "a", "0", ts(1)), (1, "a", " 1", ts(2)), (1, "a", "pos", ts(3)), (1, "a", " 1", ts(2)),
        (1, "b", "1.0", ts(1)),
        (2, "a", "1", ts(1)), (2, "b", "0", ts(1)),
        (3, "a", "?", ts(1)), (3, "b", None, ts(2)),
        (9, "c", "0", ts(5)),
    ], "log_id bigint, labeller string, label string, labelled_at string").withColumn(
        "labelled_at", F.to_timestamp("labelled_at"))
    kept = {(r.log_id, r.labeller): (r.label, r.n_submissions) for r in audit.kept_labels(labels).collect()}
    assert kept == {(1, "a"): (1.0, 3), (1, "b"): (1.0, 1), (2, "a"): (1.0, 1), (2, "b"): (0.0, 1), (9, "c"): (0.0, 1)}
    cons = {r.log_id: (r.n_raters, r.n_positive, r.label, r.unanimous)
            for r in audit.hand_label_consensus(labels).collect()}
    assert cons == {1: (2, 2, 1.0, True), 2: (2, 1, None, False), 9: (1, 0, 0.0, True)}
    log = spark.createDataFrame([
        (1, "lr", "f", "1767572280000 ms", "t1", "1.0"), (2, "lr", "f", "1767572280000 ms", "t2", "0"),
        (3, "svc", "f", "-1 ms", "t3", "nan"), (4, "svc", "f", None, None, "1"),
    ], "log_id bigint, model string, source_file string, batch_time string, text string, prediction string")
    att = {r.log_id: (r.prediction, r.label, r.n_raters) for r in audit.attach_hand_labels(log, labels).collect()}
    assert att == {1: (1.0, 1.0, 2), 2: (0.0, None, 2), 3: (None, None, 0), 4: (1.0, None, 0)}
    conf = {(r.model, r.label, r.prediction): r.n for r in audit.confusion_matrix(log, labels).collect()}
    assert conf == {("lr", 1.0, 1.0): 1}
    conflicts = [r.log_id for r in audit.hand_label_conflicts(log, labels).collect()]
    assert conflicts == [2]
