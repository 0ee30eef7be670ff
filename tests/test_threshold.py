"""Decision thresholds and the choice of messages to label, with the stored model."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from moodlens import catalog
from moodlens.operators.audit import attach_hand_labels
from moodlens.plans.labelling import select_messages_to_label, wording
from moodlens.plans.pipeline import LR
from moodlens.plans.store import model_dir, trained_model
from moodlens.plans.threshold import threshold_report
from moodlens.sources.models import load_model, load_notes, latest_version
from moodlens.sources.tables import hand_labels, prediction_log, stream_messages


def test_counts_at_each_threshold(spark):
    rows = [(float(k % 3 == 0), k / 100) for k in range(101)]
    scored = spark.createDataFrame([(y, Vectors.dense(1 - p, p)) for y, p in rows], ["label", "probability"])
    got = {r.threshold_pct: r for r in threshold_report(scored).collect()}
    assert sorted(got) == list(range(5, 100, 5))
    for pct, r in got.items():
        hit = [(p > pct / 100, y == 1.0) for y, p in rows]
        assert (r.tp, r.fp, r.fn, r.tn) == tuple(hit.count(x) for x in ((True, True), (True, False), (False, True), (False, False)))


def test_the_chosen_threshold_is_saved_with_a_model(spark, tiny_dir):
    rows = {r.threshold_pct: r for r in catalog.tune_decision_threshold(spark, tiny_dir).collect()}
    chosen, = (pct for pct, r in rows.items() if r.chosen)
    held_out = catalog.train_logistic_regression(spark, tiny_dir)
    assert rows[50].tp == held_out.filter("prediction = 1 and label = 1").count()
    assert rows[50].fp == held_out.filter("prediction = 1 and label = 0").count()
    path = f"{model_dir(spark, tiny_dir, LR)}-with-threshold"
    assert load_notes(spark, latest_version(spark, path))["threshold"] == chosen / 100
    scored = load_model(spark, path).transform(held_out.select("text", "label"))
    assert scored.filter("prediction = 1 and label = 1").count() == rows[chosen].tp


def test_messages_to_label_are_the_least_certain_new_wordings(spark, tiny_dir):
    model, _ = trained_model(spark, tiny_dir, LR)
    feed, log, labels = (read(spark, tiny_dir) for read in (stream_messages, prediction_log, hand_labels))
    got = select_messages_to_label(model, feed, log, labels, 50).collect()
    known = {r[0] for r in attach_hand_labels(log, labels).filter("label is not null").select(wording("text")).collect()}
    forms = {}
    scored = model.transform(feed.withColumnRenamed("value", "text")).select(
        wording("text").alias("form"), "msg_id", "arrived_at", "text", vector_to_array("probability")[1].alias("p"))
    for r in scored.orderBy("arrived_at", "msg_id").collect():
        if r.form.strip("".join(map(chr, range(33)))) and r.form not in known:
            first = forms.setdefault(r.form, (r.msg_id, r.text, r.p, set()))
            first[3].add(r.msg_id)
    nearest = sorted(abs(p - 0.5) for _, _, p, _ in forms.values())[:50]
    assert [r["rank"] for r in got] == list(range(1, len(nearest) + 1))
    assert all(abs(abs(r.probability - 0.5) - want) < 1e-12 for r, want in zip(got, nearest))
    by_id = {(i, text): len(ids) for i, text, _, ids in forms.values()}
    assert all(by_id[r.msg_id, r.text] == r.n_messages for r in got)
