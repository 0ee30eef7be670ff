"""Model reports over the smallest table set: tuning table, comparison, corpus
ranking, round trip, scoring laws and fitted parameters."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlens import catalog
from moodlens.sources.tables import stream_messages


@pytest.fixture(scope="module")
def folder(tiny_dir):
    return tiny_dir


def test_grid_search_table(spark, folder):
    rows = catalog.grid_search_cross_validation(spark, folder).collect()
    by_family = {}
    for r in rows:
        by_family.setdefault(r.family, []).append(r)
        assert 0.0 <= r.mean_f1 <= 1.0
    assert {f: len(v) for f, v in by_family.items()} == {"lr": 6, "rf": 3, "svc": 3}
    for fam, rs in by_family.items():
        best = [r for r in rs if r.is_best]
        assert len(best) == 1 and best[0].mean_f1 == max(r.mean_f1 for r in rs)
    assert {r.reg_param for r in by_family["rf"]} == {None}
    assert {r.reg_param for r in by_family["svc"]} == {0.0}


def test_model_comparison_and_round_trip(spark, folder):
    comp = {r.family: r for r in catalog.model_comparison(spark, folder).collect()}
    assert set(comp) == {"lr", "rf", "svc"}
    audit = {r.model: r for r in catalog.audit_stream_predictions(spark, folder).collect()}
    for fam, r in comp.items():
        assert 0 <= r.test_weighted_f1 <= 1
        if fam in audit:
            assert r.stream_f1 == audit[fam].f1 and r.stream_accuracy == audit[fam].accuracy
    trips = {r.family: (r.n_rows, r.n_changed) for r in catalog.model_round_trip(spark, folder).collect()}
    n = catalog.load_labelled_corpus(spark, folder).count()
    assert trips == {"lr": (n, 0), "rf": (n, 0), "svc": (n, 0)}


def test_corpus_selection(spark, folder):
    rows = catalog.corpus_selection(spark, folder).collect()
    assert {r.corpus for r in rows} == {"cluster_posts", "emoticon_posts", "film_reviews"}
    ordered = sorted(rows, key=lambda r: r.rank)
    assert ordered[0].rank == 1
    for a, b in zip(ordered, ordered[1:]):
        assert a.weighted_f1 >= b.weighted_f1
    for r in rows:
        assert 0 < r.n_test < r.n_used


def test_scoring_laws(spark, folder):
    scored = catalog.score_table_batch(spark, folder)
    feed = stream_messages(spark, folder)
    assert scored.count() == feed.count()
    per_text = scored.groupBy("text").agg(F.countDistinct("prediction").alias("k"))
    assert per_text.filter("k > 1").count() == 0
    assert scored.filter(F.col("prediction").isNull()).count() == 0
    streamed = catalog.score_message_stream(spark, folder)
    assert sorted(streamed.select("msg_id", "text", "prediction").collect(), key=str) == \
        sorted(scored.select("msg_id", "text", "prediction").collect(), key=str)
    share = catalog.stream_predicted_share(spark, folder)
    assert share.agg(F.sum("n")).first()[0] == feed.count()


def test_svm_and_forest_reports(spark, folder):
    svm = catalog.fit_svm_coefficients(spark, folder)
    assert svm.count() == 1001 and svm.filter("bucket = -1").count() == 1
    trees = catalog.fit_forest_trees(spark, folder).collect()
    assert len(trees) == 100 and all(1 <= t.num_nodes and t.depth <= 5 for t in trees)


def test_held_out_confusion_covers_every_held_out_row(spark, folder):
    from moodlens.plans.store import trained_model

    rows = catalog.held_out_confusion(spark, folder).collect()
    for fam in ("lr", "rf", "svc"):
        n_test = trained_model(spark, folder, fam)[1]["n_test"]
        assert sum(r.n for r in rows if r.family == fam) == n_test
