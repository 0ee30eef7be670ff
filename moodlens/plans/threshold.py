"""Choosing the probability above which a message counts as positive.

A threshold of one half can skew the predicted class mix. The threshold is chosen on
training rows, each scored by a model that has not seen its fold, so the held-out
rows still tell how good the choice is.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.audit import ratio, weighted_f1_from_counts
from moodlens.operators.corpus import accepted_rows
from moodlens.operators.sampling import TEST, TRAIN, fold_of, with_side
from moodlens.plans.pipeline import LR, FeatureSpec, feature_model_stages, tail_pipeline
from moodlens.plans.store import model_dir, trained_model
from moodlens.plans.training import DEFAULT_CORPUS, prepared
from moodlens.sources.models import save_model
from moodlens.sources.tables import labelled_posts

log = logging.getLogger("moodlens")

STEP = 5  # between thresholds, in per cent


def threshold_report(scored: DataFrame) -> DataFrame:
    """Confusion counts, predicted share and weighted F1 at each threshold.

    ``scored`` has ``label`` and ``probability`` (a vector). Rows are counted by the
    number of thresholds that their probability exceeds, in one pass; each
    threshold's counts are sums of these few numbers.
    """
    steps = range(STEP, 100, STEP)
    exceeded = F.size(F.filter(F.array(*(F.lit(pct / 100) for pct in steps)), lambda t: F.col("p") > t))
    tally = (scored.select("label", vector_to_array("probability")[1].alias("p"))
             .groupBy("label", exceeded.alias("exceeded")).agg(F.count("*").alias("n")))
    positive = F.col("exceeded") * STEP >= F.col("threshold_pct")
    total = lambda wanted: F.coalesce(F.sum(F.when(wanted, F.col("n"))), F.lit(0)).cast("bigint")
    is_one = F.col("label") == 1.0
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return (tally.withColumn("threshold_pct", F.explode(F.array(*map(F.lit, steps)))).groupBy("threshold_pct").agg(
        total(positive & is_one).alias("tp"), total(positive & ~is_one).alias("fp"),
        total(~positive & is_one).alias("fn"), total(~positive & ~is_one).alias("tn"))
        .withColumn("predicted_share", ratio(tp + fp, tp + fp + fn + tn))
        .withColumn("weighted_f1", weighted_f1_from_counts(tp, fp, fn, tn)))


def best_threshold(train: DataFrame, width: int, reg_param: float, seed: int = 42, num_folds: int = 5) -> Row:
    """The report's row with the highest weighted F1 over ``train``.

    Each row is scored by a model fitted on the other folds. Of equal thresholds
    the one nearest to one half is taken, then the lower one.
    """
    rows, _, terms = prepared(train.withColumn("fold", fold_of("text", seed, num_folds)), FeatureSpec())
    rows = rows.select(terms, "label", "fold").persist()
    stages = feature_model_stages(terms, LR, seed)
    params = {stages.hashing.numFeatures: width, stages.classifier.regParam: reg_param}
    try:
        parts = [tail_pipeline(stages).fit(rows.filter(F.col("fold") != k), params)
                 .transform(rows.filter(F.col("fold") == k)).select("label", "probability") for k in range(num_folds)]
        report = threshold_report(reduce(DataFrame.unionAll, parts)).collect()
    finally:
        rows.unpersist()
    return max(report, key=lambda r: (r.weighted_f1, -abs(r.threshold_pct - 50), -r.threshold_pct))


def with_threshold(model: PipelineModel, threshold: float) -> PipelineModel:
    """A copy of a logistic-regression pipeline that predicts 1 above ``threshold``."""
    *features, classifier = model.stages
    return PipelineModel([*features, classifier.copy().setThreshold(threshold)])


def tune_decision_threshold(spark: SparkSession, folder: str, corpus: str = DEFAULT_CORPUS, seed: int = 42) -> DataFrame:
    """Report every threshold on the held-out rows and save a model that uses the best.

    The new model is saved beside the current one.
    """
    model, notes = trained_model(spark, folder, LR, corpus, seed=seed)
    best = next(c for c in notes["candidates"] if c["is_best"])
    posts = with_side(accepted_rows(labelled_posts(spark, folder)).filter(F.col("corpus") == corpus), seed)
    chosen = best_threshold(posts.filter(F.col("side") == TRAIN), best["width"], best["reg_param"], seed)
    path = f"{model_dir(spark, folder, LR, corpus, seed=seed)}-with-threshold"
    version = save_model(spark, with_threshold(model, chosen.threshold_pct / 100), path,
                         {"threshold": chosen.threshold_pct / 100, "training_weighted_f1": chosen.weighted_f1})
    log.info("threshold %d %%, weighted F1 %.4f over training rows: %s", chosen.threshold_pct, chosen.weighted_f1, version)
    held_out = model.transform(posts.filter(F.col("side") == TEST))
    return threshold_report(held_out).withColumn("chosen", F.col("threshold_pct") == chosen.threshold_pct)
