"""Retraining the sentiment model with hand-labelled lines of the stream.

The corpus shows how people write elsewhere; the labelled lines show how they
write in the feed. The new model learns from both. It is saved beside the current
one, which stays in place until somebody decides on the figures.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.audit import attach_hand_labels
from moodlens.operators.corpus import accepted_rows
from moodlens.operators.sampling import TEST, TRAIN, with_side
from moodlens.plans.pipeline import LR
from moodlens.plans.store import model_dir, trained_model
from moodlens.plans.training import DEFAULT_CORPUS, fit_tuned, held_out_f1, predict
from moodlens.sources.models import save_model
from moodlens.sources.tables import hand_labels, labelled_posts, prediction_log

log = logging.getLogger("moodlens")


def labelled_lines(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Logged lines with text and a true label: ``log_id``, ``text``, ``label``."""
    return attach_hand_labels(lines, labels).filter("text is not null and label is not null").select("log_id", "text", "label")


def retrain_with_hand_labels(spark: SparkSession, folder: str, family: str = LR, corpus: str = DEFAULT_CORPUS,
                             seed: int = 42) -> DataFrame:
    """Train a new model on corpus and hand-labelled lines, and compare it with the current one.

    Corpus rows and lines are split by the same hash of their text, so neither
    model has seen a held-out line's wording, from whichever source. Returns the
    held-out lines: ``log_id``, ``text``, ``label``, ``current_prediction`` and
    ``new_prediction``. Both weighted F1 values are logged and stored with the new
    model, which goes to a folder of its own.
    """
    current, _ = trained_model(spark, folder, family, corpus, seed=seed)
    lines = with_side(labelled_lines(prediction_log(spark, folder), hand_labels(spark, folder)), seed)
    posts = with_side(accepted_rows(labelled_posts(spark, folder)).filter(F.col("corpus") == corpus), seed)
    train = posts.select("text", "label", "side").unionAll(lines.select("text", "label", "side")).filter(
        F.col("side") == TRAIN).drop("side")
    new, _ = fit_tuned(train, train.count(), family, seed=seed)
    scored = lines.filter(F.col("side") == TEST).drop("side")
    for name, model in (("current_prediction", current), ("new_prediction", new)):
        scored = predict(model, scored).withColumnRenamed("prediction", name)
    f1 = {name: held_out_f1(scored.select("label", F.col(f"{name}_prediction").alias("prediction"))) for name in ("current", "new")}
    path = f"{model_dir(spark, folder, family, corpus, seed=seed)}-with-hand-labels"
    version = save_model(spark, new, path, {"weighted_f1": f1["new"], "current_weighted_f1": f1["current"]})
    log.info("weighted F1 on held-out stream lines: %.4f with hand labels (%s), %.4f without", f1["new"], version, f1["current"])
    return scored
