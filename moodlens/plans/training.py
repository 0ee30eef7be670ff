"""Training job: tune, fit, save and evaluate a sentiment model.

The job reads a labelled corpus, keeps rows with text and a valid class
(counting the rest by reason), splits them about 70/30 by a hash of the text,
assigns training rows to five folds the same way, and tunes hashing width (and
for logistic regression the L2 penalty) by cross-validation on weighted F1.
The best candidate is refitted on all training rows, saved (replacing an
earlier model), used to predict the held-out rows, and those predictions are
written as headerless CSV ``text, label, prediction``.

Cleaning and tokenizing do not depend on the data, so they run once before
tuning, and hashing once per width, instead of once per candidate and fold; IDF
weights and the classifier belong to a fold, so no fold's rows reach its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.operators.audit import confusion_counts
from moodlens.functions.labels import corpus_label
from moodlens.operators.corpus import load_labelled_corpus, reject_reason
from moodlens.operators.sampling import TEST, TRAIN, check_folds, fold_of, split_side
from moodlens.plans.tuning import cross_validate
from moodlens.plans.pipeline import (
    FAMILIES, INTERMEDIATE_COLS, LR, RF, SVC, FeatureSpec, feature_model_stages,
    fitted_pipeline, prep_stages, tail_pipeline,
)
from moodlens.session import partitions_for_rows, path_exists
from moodlens.sources.csv import write_held_out
from moodlens.sources.models import is_folder, save_model

DEFAULT_CORPUS = "cluster_posts"

# The search space: hashing widths for every family, L2 penalties for LR.
GRID_WIDTHS = (10, 100, 1000)
LR_REG_PARAMS = (0.1, 0.01)


@dataclass
class Candidate:
    family: str
    width: int
    reg_param: float | None
    mean_f1: float = float("nan")
    is_best: bool = False


@dataclass
class TrainingResult:
    family: str
    corpus: str
    model: PipelineModel
    held_out: DataFrame
    weighted_f1: float
    candidates: list[Candidate]
    n_used: int
    n_test: int
    rejected: dict = field(default_factory=dict)
    baseline_f1: float = 0.0
    version: str | None = None

    def summary(self) -> dict:
        return {
            "family": self.family, "corpus": self.corpus,
            "weighted_f1": self.weighted_f1, "baseline_f1": self.baseline_f1,
            "n_used": self.n_used, "n_test": self.n_test,
            "rejected": self.rejected,
            "candidates": [c.__dict__ for c in self.candidates],
        }


def param_grid(stages, family: str, widths=GRID_WIDTHS, reg_params=LR_REG_PARAMS):
    """Candidates ordered so the first best wins ties: smaller width, larger penalty."""
    builder = ParamGridBuilder().addGrid(stages.hashing.numFeatures, sorted(widths))
    if family == LR:
        builder = builder.addGrid(stages.classifier.regParam, sorted(reg_params, reverse=True))
    maps = builder.build()
    reg = stages.classifier.regParam if family == LR else None
    return sorted(maps, key=lambda m: (m[stages.hashing.numFeatures], -(m[reg] if reg else 0.0)))


def prepared(df: DataFrame, spec: FeatureSpec) -> tuple[DataFrame, list, str]:
    """Adds the hashed-term column with the stateless stages; returns them too."""
    prep, terms = prep_stages(spec)
    out = df
    for st in prep:
        out = st.transform(out)
    return out, prep, terms


def corpus_rows(posts: DataFrame, corpus: str | None) -> DataFrame:
    return posts if corpus is None else posts.filter(F.col("corpus") == corpus)


def weighted_f1_value(tp: int, fp: int, fn: int, tn: int) -> float:
    """Class-share-weighted F1 from confusion counts (0 for an undefined ratio)."""
    def f1(t, p_, n_):
        d = 2 * t + p_ + n_
        return 0.0 if d == 0 else 2 * t / d
    n = tp + fp + fn + tn
    if n == 0:
        return 0.0
    return ((tp + fn) * f1(tp, fp, fn) + (tn + fp) * f1(tn, fn, fp)) / n


def majority_baseline_f1(by_side: dict) -> float:
    """Held-out weighted F1 of always predicting the training majority (1.0 on a tie).

    ``by_side`` maps (side, label) to row counts.
    """
    train_pos = by_side.get((TRAIN, 1.0), 0)
    train_neg = by_side.get((TRAIN, 0.0), 0)
    pos, neg = by_side.get((TEST, 1.0), 0), by_side.get((TEST, 0.0), 0)
    if train_pos >= train_neg:
        return weighted_f1_value(pos, neg, 0, 0)
    return weighted_f1_value(0, 0, pos, neg)


def held_out_f1(predictions: DataFrame) -> float:
    """Weighted F1 of ``label`` against ``prediction``, from one aggregate."""
    c = confusion_counts(predictions, []).first()
    if c is None:
        return 0.0
    return weighted_f1_value(c["tp"], c["fp"], c["fn"], c["tn"])


def tune(train: DataFrame, family: str, terms_col: str, seed: int = 42,
         num_folds: int = 5, parallelism: int = 8, widths=GRID_WIDTHS,
         reg_params=LR_REG_PARAMS):
    """Cross-validate the family's grid on ``train`` (with a ``fold`` column).

    IDF weights and classifier are fitted per candidate and fold, so IDF never
    sees its own validation fold.
    """
    stages = feature_model_stages(terms_col, family, seed)
    grid = param_grid(stages, family, widths, reg_params)
    means, best = cross_validate(stages, grid, MulticlassClassificationEvaluator(metricName="f1"),
                                 train, "fold", num_folds, parallelism)
    model = tail_pipeline(stages).fit(train, grid[best])
    candidates = []
    for m, score in zip(grid, means):
        reg = m[stages.classifier.regParam] if family == LR else (0.0 if family == SVC else None)
        candidates.append(Candidate(family, int(m[stages.hashing.numFeatures]), reg, float(score)))
    candidates[best].is_best = True
    return model, candidates


def fit_tuned(train: DataFrame, n_train: int, family: str, spec: FeatureSpec = FeatureSpec(), seed: int = 42,
              num_folds: int = 5, parallelism: int = 8, widths=GRID_WIDTHS, reg_params=LR_REG_PARAMS,
              rows_per_partition: int = 50_000) -> tuple[PipelineModel, list[Candidate]]:
    """Tune a family on ``n_train`` training rows (``text``, ``label``) and fit the best candidate on all of them."""
    train = train.withColumn("fold", fold_of("text", seed, num_folds))
    cores = train.sparkSession.sparkContext.defaultParallelism
    train = train.repartition(partitions_for_rows(n_train, rows_per_partition, cores))
    train_ready, prep, terms = prepared(train, spec)
    train_ready = train_ready.select(terms, "label", "fold").persist()
    try:
        check_folds(train_ready, num_folds)
        best_tail, candidates = tune(train_ready, family, terms, seed, num_folds,
                                     parallelism, widths, reg_params)
    finally:
        train_ready.unpersist()
    return fitted_pipeline(prep, best_tail), candidates


def train_model(posts: DataFrame, family: str, corpus: str | None = DEFAULT_CORPUS,
                seed: int = 42, model_path: str | None = None,
                held_out_path: str | None = None, spec: FeatureSpec = FeatureSpec(),
                num_folds: int = 5, parallelism: int = 8, widths=GRID_WIDTHS,
                reg_params=LR_REG_PARAMS, rows_per_partition: int = 50_000) -> TrainingResult:
    """The training job for one family on one corpus; see the module docstring.

    ``parallelism`` fits run at once, each with its own cached copy of the prepared
    rows, so a large corpus may want fewer.
    """
    if family not in FAMILIES:
        raise ValueError(f"unknown model family {family!r}")
    spark = posts.sparkSession
    if held_out_path and path_exists(spark, held_out_path):
        raise FileExistsError(f"held-out output {held_out_path} already exists")
    if model_path and path_exists(spark, model_path) and not is_folder(spark, model_path):
        raise FileExistsError(f"{model_path} is a file, not a model folder")

    source = corpus_rows(posts, corpus)
    # One pass counts rejected rows by reason and accepted rows by side.
    reason = reject_reason(F.col("text"), corpus_label("label"))
    tally = source.select(
        reason.alias("reason"),
        F.when(reason.isNull(), split_side("text", seed)).alias("side"),
        F.when(reason.isNull(), corpus_label("label")).alias("label"),
    ).groupBy("reason", "side", "label").count().collect()
    rejected = {}
    by_side = {}
    for r in tally:
        if r["reason"] is not None:
            rejected[r["reason"]] = rejected.get(r["reason"], 0) + int(r["count"])
        else:
            by_side[(r["side"], r["label"])] = int(r["count"])
    n_train = by_side.get((TRAIN, 0.0), 0) + by_side.get((TRAIN, 1.0), 0)
    baseline = majority_baseline_f1(by_side)

    rows = load_labelled_corpus(source).accepted.withColumn("side", split_side("text", seed))
    test = rows.filter(F.col("side") == TEST)
    model, candidates = fit_tuned(rows.filter(F.col("side") == TRAIN), n_train, family, spec, seed, num_folds,
                                  parallelism, widths, reg_params, rows_per_partition)

    held_out = predict(model, test).select("row_id", "text", "label", "prediction")
    scored = held_out.persist()
    try:
        if held_out_path:
            write_held_out(scored, held_out_path)
        c = confusion_counts(scored, []).first()
    finally:
        scored.unpersist()
    n_test = 0 if c is None else int(c["n"])
    f1 = 0.0 if c is None else weighted_f1_value(c["tp"], c["fp"], c["fn"], c["tn"])
    result = TrainingResult(family, corpus or "*", model, held_out, f1, candidates,
                            n_train + n_test, n_test, rejected, baseline_f1=baseline)
    if model_path:
        result.version = save_model(spark, model, model_path, result.summary())
    return result


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline and drop its intermediate columns."""
    out = model.transform(df)
    return out.drop(*[c for c in INTERMEDIATE_COLS if c in out.columns and c not in df.columns])
