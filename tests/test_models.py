"""Model families, tuning and the training job."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from moodlens.operators import corpus
from moodlens.operators.sampling import TEST, fold_of, split_side
from moodlens.plans.pipeline import LR, RF, SVC, FeatureSpec, feature_model_stages, tail_pipeline
from moodlens.plans.retraining import labelled_lines, retrain_with_hand_labels
from moodlens.plans.store import model_dir
from moodlens.plans.training import (
    held_out_f1, param_grid, predict, prepared, train_model, weighted_f1_value,
)
from moodlens.plans.tuning import cross_validate
from moodlens.sources.csv import HELD_OUT_SCHEMA, read_csv
from moodlens.sources.models import latest_version, load_model, load_notes, save_model
from moodlens.sources.tables import hand_labels, labelled_posts, prediction_log

POS = ["happy", "great", "love", "sunny", "win", "fun"]
NEG = ["sad", "awful", "hate", "rainy", "lose", "dull"]
FILLER = ["the", "day", "was", "so", "and", "today", "we", "it"]


@pytest.fixture(scope="module")
def separable(spark):
    # Made-up posts: filler words plus words that decide the class.
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):
        label = float(i % 2)
        words = list(rng.choice(FILLER, 4)) + list(rng.choice(POS if label else NEG, 2))
        rng.shuffle(words)
        rows.append((i, "fixture", " ".join(words) + f" n{i}", "1" if label else "0"))
    return spark.createDataFrame(rows, "row_id bigint, corpus string, text string, label string")


@pytest.mark.parametrize("family", [LR, RF, SVC])
def test_each_family_learns_separable_corpus(separable, family):
    res = train_model(separable, family, corpus="fixture", parallelism=8)
    assert res.weighted_f1 >= 0.95
    assert res.n_test == res.held_out.count()
    best = [c for c in res.candidates if c.is_best]
    assert len(best) == 1
    assert best[0].mean_f1 == max(c.mean_f1 for c in res.candidates)
    if family == LR:
        assert len(res.candidates) == 6
        assert {c.reg_param for c in res.candidates} == {0.1, 0.01}
    else:
        assert len(res.candidates) == 3


def test_linear_predictions_follow_the_margin(separable):
    res = train_model(separable, LR, corpus="fixture", parallelism=8)
    lr = res.model.stages[-1]
    w, b = lr.coefficients.toArray(), lr.intercept
    scored = res.model.transform(corpus.accepted_rows(separable)).select("features", "prediction").collect()
    for r in scored:
        margin = float(r.features.dot(w)) + b
        assert r.prediction == (1.0 if margin > 0 else 0.0)


def test_round_trip_changes_nothing(spark, separable):
    res = train_model(separable, SVC, corpus="fixture", parallelism=8)
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    first = save_model(spark, res.model, path)
    second = save_model(spark, res.model, path)
    assert latest_version(spark, path) == second != first
    loaded = load_model(spark, path)
    rows = corpus.accepted_rows(separable)
    a = predict(res.model, rows).select("row_id", "text", F.col("prediction").alias("a"))
    b = predict(loaded, a).select("row_id", "a", F.col("prediction").alias("b"))
    assert b.filter(F.col("a") != F.col("b")).count() == 0


def test_grid_order_breaks_ties_to_smaller_width_then_larger_penalty():
    stages = feature_model_stages("words", LR)
    grid = param_grid(stages, LR)
    order = [(m[stages.hashing.numFeatures], m[stages.classifier.regParam]) for m in grid]
    assert order == [(10, 0.1), (10, 0.01), (100, 0.1), (100, 0.01), (1000, 0.1), (1000, 0.01)]


@pytest.mark.parametrize("family", [LR, RF, SVC])
def test_shared_features_score_like_whole_fits(separable, family):
    """Weights from subtracted counts must rank candidates as fitting everything per fold does."""
    rows = corpus.accepted_rows(separable).withColumn("fold", fold_of("text", 42, 3)).repartition(1)
    ready, _, terms = prepared(rows.withColumn("text", F.concat("text", F.lit(" "), F.hash("text") % 3)), FeatureSpec())
    ready = ready.select(terms, "label", "fold").persist()
    stages = feature_model_stages(terms, family)
    grid = param_grid(stages, family, widths=(4, 12))
    evaluator = MulticlassClassificationEvaluator(metricName="f1")
    want = []
    for candidate in grid:
        fits = [(tail_pipeline(stages).fit(ready.filter(F.col("fold") != k), candidate), ready.filter(F.col("fold") == k)) for k in range(3)]
        want.append(sum(evaluator.evaluate(m.transform(held)) for m, held in fits) / 3)
    means, best = cross_validate(stages, grid, evaluator, ready, "fold", 3)
    ready.unpersist()
    assert means == pytest.approx(want) and len(set(want)) > 1
    assert best == want.index(max(want))


def test_retraining_keeps_the_current_model_and_held_out_labels_apart(spark, tiny_dir):
    got = retrain_with_hand_labels(spark, tiny_dir)
    rows = got.collect()
    lines = labelled_lines(prediction_log(spark, tiny_dir), hand_labels(spark, tiny_dir))
    held = lines.filter(split_side("text") == TEST)
    assert sorted((r.log_id, r.text, r.label) for r in rows) == sorted(map(tuple, held.collect()))
    assert {r.current_prediction for r in rows} | {r.new_prediction for r in rows} <= {0.0, 1.0}
    current = model_dir(spark, tiny_dir, LR)
    notes = load_notes(spark, latest_version(spark, f"{current}-with-hand-labels"))
    assert math.isclose(notes["weighted_f1"], held_out_f1(got.withColumnRenamed("new_prediction", "prediction")))
    assert "n_test" in load_notes(spark, latest_version(spark, current))


def test_variants_train(separable):
    for spec in (FeatureSpec(ngram=2), FeatureSpec(stop_words=("the", "and", "dont"))):
        res = train_model(separable, LR, corpus="fixture", spec=spec, parallelism=8)
        assert res.weighted_f1 >= 0.95
        assert any(type(s).__name__ in ("NGram", "StopWordsRemover") for s in res.model.stages)


def test_training_job_on_corpus(spark, tiny_dir):
    posts = labelled_posts(spark, tiny_dir)
    base = tempfile.mkdtemp(prefix="train-job-")
    res = train_model(posts, LR, model_path=f"{base}/model", held_out_path=f"{base}/held")
    acc = corpus.accepted_rows(posts).filter("corpus = 'cluster_posts'")
    held = res.held_out
    assert held.count() == res.n_test and res.n_used == acc.count()
    assert held.select("row_id").distinct().count() == res.n_test
    written = read_csv(spark, f"{base}/held", HELD_OUT_SCHEMA)
    assert sorted(written.collect()) == sorted(held.select("text", "label", "prediction").collect())
    # held-out weighted F1 at least that of always predicting the training majority
    c = held.agg(F.count_if(F.col("label") == 1.0).alias("p"), F.count(F.lit(1)).alias("n")).first()
    tr = acc.join(held.select("row_id"), "row_id", "left_anti").agg(
        F.avg("label").alias("share")).first().share
    maj_pos = tr >= 0.5
    base_f1 = weighted_f1_value(c.p, c.n - c.p, 0, 0) if maj_pos else weighted_f1_value(0, 0, c.p, c.n - c.p)
    assert res.weighted_f1 >= base_f1 - 1e-12
    assert math.isclose(res.baseline_f1, base_f1)
    assert math.isclose(res.weighted_f1, held_out_f1(held))
    rejected = posts.filter("corpus = 'cluster_posts'").count() - acc.count()
    assert sum(res.rejected.values()) == rejected
    assert load_model(spark, f"{base}/model") is not None
    assert load_notes(spark, latest_version(spark, f"{base}/model"))["n_test"] == res.n_test
    with pytest.raises(FileExistsError):
        train_model(posts, LR, held_out_path=f"{base}/held")
