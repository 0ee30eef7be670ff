"""Auditing logged stream predictions against human labels.

Inputs are the prediction log of a scoring run (one row per scored line, every
field as text) and the hand labels people gave those lines. The chain is:

1. parse the log: batch stamp ``'<epoch ms> ms'`` and prediction ``0``/``1``;
2. reduce each rater's submissions for a line to one kept label, the latest
   valid one;
3. reduce a line's kept labels to a true label by majority (a tie gives none);
4. count predictions against true labels and derive every quality figure from
   those counts.

Every step is a grouping or an equi-join on ``log_id``; no step gathers a model's
or a rater's lines into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.functions.labels import binary_class
from moodlens.functions.text import text_tokens, trim_edges
from moodlens.functions.timefmt import utc_date
from moodlens.operators.topk import top_k_per_group

# A batch stamp: ASCII digits, one space, "ms" (after trimming the edges).
STAMP_PATTERN = r"^([0-9]+) ms\z"

# Model families that wrote the log, in report order.
MODELS = ("lr", "rf", "svc")


# --------------------------------------------------------------------------- parse


def parse_batch_ms(c: Column | str) -> Column:
    """Epoch milliseconds of a ``'<digits> ms'`` stamp, else null."""
    s = trim_edges(F.col(c) if isinstance(c, str) else c)
    digits = F.regexp_extract(s, STAMP_PATTERN, 1)
    return F.when(s.rlike(STAMP_PATTERN), digits.try_cast("bigint"))


def batch_timestamp(ms: Column) -> Column:
    """``ms`` as a timestamp; null beyond what a timestamp can hold."""
    return F.when(ms <= 9223372036854775, F.timestamp_millis(ms))


def parsed_log(log: DataFrame) -> DataFrame:
    """Every log line with ``batch_ms``, ``batch_ts``, parsed ``prediction``, ``valid``."""
    return log.select(
        "log_id", "model", "source_file", "batch_time", "text",
        F.col("prediction").alias("raw_prediction"),
        parse_batch_ms("batch_time").alias("batch_ms"),
        binary_class("prediction").alias("prediction"),
    ).withColumn(
        "batch_ts", batch_timestamp(F.col("batch_ms"))
    ).withColumn(
        "valid", F.col("batch_ms").isNotNull() & F.col("prediction").isNotNull()
    )


def prediction_log_scan(log: DataFrame) -> DataFrame:
    return parsed_log(log).select(
        "log_id", "model", "batch_ms", "batch_ts", "text", "prediction", "valid"
    )


def log_quarantine(log: DataFrame) -> DataFrame:
    """Unparseable lines with the first failing field and its raw value."""
    p = parsed_log(log).filter(~F.col("valid"))
    failing = F.when(F.col("batch_ms").isNull(), F.lit("batch_time")).otherwise(F.lit("prediction"))
    raw = F.when(F.col("batch_ms").isNull(), F.col("batch_time")).otherwise(F.col("raw_prediction"))
    return p.select(
        "log_id", "model", "source_file", "batch_time", "text",
        F.col("raw_prediction").alias("prediction"),
        failing.alias("failing_field"), raw.alias("failing_value"),
    )


# ---------------------------------------------------------------------- hand labels


def kept_labels(hand_labels: DataFrame) -> DataFrame:
    """One row per (log_id, labeller) with a valid submission.

    ``label`` is the valid label with the latest ``labelled_at`` (rows equal in
    log_id, labeller and labelled_at are copies, so equal times carry equal
    labels), ``n_submissions`` counts the pair's distinct submission times,
    invalid ones included. It is one hash aggregate with map-side partial
    results; a pair's set of times is bounded by how often one rater resubmits
    one line.
    """
    subs = hand_labels.select(
        "log_id", "labeller", "labelled_at", binary_class("label").alias("value")
    )
    valid = F.col("value").isNotNull()
    latest = F.max_by(F.struct("labelled_at", "value"), F.when(valid, F.col("labelled_at")))
    return (
        subs.groupBy("log_id", "labeller")
        .agg(F.size(F.collect_set("labelled_at")).cast("bigint").alias("n_submissions"),
             latest.alias("kept"))
        .filter(F.col("kept").isNotNull() & F.col("kept")["value"].isNotNull())
        .select(
            "log_id", "labeller",
            F.col("kept")["value"].alias("label"),
            F.col("kept")["labelled_at"].alias("labelled_at"),
            "n_submissions",
        )
    )


def majority_label(n_raters: Column, n_positive: Column) -> Column:
    """1.0 above half, 0.0 below half, null on a tie."""
    return (
        F.when(n_positive * 2 > n_raters, F.lit(1.0))
        .when(n_positive * 2 < n_raters, F.lit(0.0))
        .otherwise(F.lit(None).cast("double"))
    )


def consensus(kept: DataFrame) -> DataFrame:
    """One row per labelled log_id: raters, positives, majority label, unanimity."""
    agg = kept.groupBy("log_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_raters"),
        F.count_if(F.col("label") == 1.0).cast("int").alias("n_positive"),
    )
    return agg.select(
        "log_id", "n_raters", "n_positive",
        majority_label(F.col("n_raters"), F.col("n_positive")).alias("label"),
        ((F.col("n_positive") == 0) | (F.col("n_positive") == F.col("n_raters"))).alias("unanimous"),
    )


def hand_label_consensus(hand_labels: DataFrame) -> DataFrame:
    return consensus(kept_labels(hand_labels))


def hand_label_conflicts(log: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """Logged lines whose kept labels include both classes, with their message."""
    c = consensus(kept_labels(hand_labels)).filter(~F.col("unanimous"))
    return log.select("log_id", "model", "text").join(c, "log_id", "inner").select(
        "log_id", "model", "text", "n_raters", "n_positive"
    )


def labeller_agreement(hand_labels: DataFrame) -> DataFrame:
    """Raw agreement and Cohen's kappa for each pair of raters a < b.

    A line has at most one kept label per rater, so the self-join on log_id
    yields at most (raters on the line choose 2) pairs per line.
    """
    k = kept_labels(hand_labels).select("log_id", "labeller", "label")
    a = k.select("log_id", F.col("labeller").alias("labeller_a"), F.col("label").alias("la"))
    b = k.select("log_id", F.col("labeller").alias("labeller_b"), F.col("label").alias("lb"))
    pairs = a.join(b, "log_id").filter(F.col("labeller_a") < F.col("labeller_b"))
    agg = pairs.groupBy("labeller_a", "labeller_b").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.count_if(F.col("la") == F.col("lb")).alias("n_agree"),
        F.avg(F.col("la")).alias("qa"),
        F.avg(F.col("lb")).alias("qb"),
    )
    agreement = F.col("n_agree") / F.col("n_common")
    pe = F.col("qa") * F.col("qb") + (1 - F.col("qa")) * (1 - F.col("qb"))
    return agg.select(
        "labeller_a", "labeller_b", "n_common", "n_agree",
        agreement.alias("agreement"),
        F.when(pe != 1.0, (agreement - pe) / (1 - pe)).alias("kappa"),
    )


def labeller_accuracy(hand_labels: DataFrame) -> DataFrame:
    """How each rater's kept labels compare with the majority of all raters.

    Per labeller: ``n_labels`` kept labels and the share of them that are 1;
    ``n_shared`` lines that two or more raters labelled and that have a
    majority label; ``n_with_majority`` of those where this rater's label is
    the majority label, and their ratio. A rater far below the others, or with
    an unusual positive rate, is a candidate for retraining or review.
    """
    kept = kept_labels(hand_labels).select("log_id", "labeller", "label")
    lines = consensus(kept).filter((F.col("n_raters") >= 2) & F.col("label").isNotNull()) \
        .select("log_id", F.col("label").alias("majority"))
    joined = kept.join(lines, "log_id", "left")
    agg = joined.groupBy("labeller").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.avg("label").alias("positive_rate"),
        F.count("majority").alias("n_shared"),
        F.count_if(F.col("label") == F.col("majority")).alias("n_with_majority"),
    )
    return agg.select(
        "labeller", "n_labels", "positive_rate", "n_shared", "n_with_majority",
        ratio(F.col("n_with_majority"), F.col("n_shared")).alias("majority_agreement"),
    )


def labeller_workload(hand_labels: DataFrame) -> DataFrame:
    """Submissions per rater and UTC day: rows, distinct rows, lines, unusable."""
    rows = hand_labels.select(
        "labeller", "log_id", "label", "labelled_at", utc_date("labelled_at").alias("day")
    )
    distinct_rows = F.countDistinct("log_id", "labelled_at")
    return rows.groupBy("labeller", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        distinct_rows.alias("n_distinct"),
        F.countDistinct("log_id").alias("n_lines"),
        F.count_if(binary_class("label").isNull()).alias("n_invalid"),
    )


# ----------------------------------------------------------------- attach and score


def attach_hand_labels(log: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """Every log line once, with its parsed prediction and true label (or null)."""
    c = consensus(kept_labels(hand_labels)).select(
        "log_id", F.col("label").alias("true_label"), "n_raters"
    )
    lines = log.select(
        "log_id", "model", "batch_time", "text", binary_class("prediction").alias("prediction")
    )
    return lines.join(c, "log_id", "left").select(
        "log_id", "model", "batch_time", "text", "prediction",
        F.col("true_label").alias("label"),
        F.coalesce(F.col("n_raters"), F.lit(0)).cast("int").alias("n_raters"),
    )


def scored_lines(log: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """Lines with a valid prediction and a true label."""
    return attach_hand_labels(log, hand_labels).filter(
        F.col("prediction").isNotNull() & F.col("label").isNotNull()
    )


def confusion_matrix(log: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """Long confusion matrix per model: (model, label, prediction, n)."""
    return scored_lines(log, hand_labels).groupBy("model", "label", "prediction").agg(
        F.count(F.lit(1)).alias("n")
    )


def confusion_counts(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """tp, fp, fn, tn and n per group, in one aggregate."""
    p, y = F.col("prediction"), F.col("label")
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((p == 1.0) & (y == 1.0)).alias("tp"),
        F.count_if((p == 1.0) & (y == 0.0)).alias("fp"),
        F.count_if((p == 0.0) & (y == 1.0)).alias("fn"),
        F.count_if((p == 0.0) & (y == 0.0)).alias("tn"),
    )


def ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def positive_f1(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio(2 * tp, 2 * tp + fp + fn)


def weighted_f1_from_counts(tp: Column, fp: Column, fn: Column, tn: Column) -> Column:
    """Class-share-weighted F1 over the classes present among true labels."""
    n = tp + fp + fn + tn
    f1_pos = positive_f1(tp, fp, fn)
    f1_neg = ratio(2 * tn, 2 * tn + fn + fp)
    return ratio((tp + fn) * f1_pos + (tn + fp) * f1_neg, n)


def binary_report(counts: DataFrame) -> DataFrame:
    """Adds precision, recall, f1, accuracy and weighted_f1 to confusion counts."""
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return counts.select(
        "*",
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        positive_f1(tp, fp, fn).alias("f1"),
        ratio(tp + tn, n).alias("accuracy"),
        weighted_f1_from_counts(tp, fp, fn, tn).alias("weighted_f1"),
    )


def weighted_f1(log: DataFrame, hand_labels: DataFrame) -> DataFrame:
    counts = confusion_counts(scored_lines(log, hand_labels), ["model"])
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.filter(F.col("n") > 0).select(
        "model", F.col("n").alias("n_scored"),
        weighted_f1_from_counts(tp, fp, fn, tn).alias("weighted_f1"),
        positive_f1(tp, fp, fn).alias("positive_f1"),
    )


def audit_stream_predictions(log: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """Per model: lines, scored lines, confusion counts and quality figures."""
    attached = attach_hand_labels(log, hand_labels)
    is_scored = F.col("prediction").isNotNull() & F.col("label").isNotNull()
    p, y = F.col("prediction"), F.col("label")
    counts = attached.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_scored).alias("n"),
        F.count_if(is_scored & (p == 1.0) & (y == 1.0)).alias("tp"),
        F.count_if(is_scored & (p == 1.0) & (y == 0.0)).alias("fp"),
        F.count_if(is_scored & (p == 0.0) & (y == 1.0)).alias("fn"),
        F.count_if(is_scored & (p == 0.0) & (y == 0.0)).alias("tn"),
    )
    return binary_report(counts).select(
        "model", "n_lines", F.col("n").alias("n_scored"), "tp", "fp", "fn", "tn",
        "precision", "recall", "f1", "accuracy", "weighted_f1",
    )


def class_share(log: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """True and predicted class mix per model, for classes 0.0 and 1.0."""
    a = attach_hand_labels(log, hand_labels)
    agg = a.groupBy("model").agg(
        F.count_if(F.col("label").isNotNull()).alias("n_true"),
        F.count_if(F.col("label") == 1.0).alias("true_pos"),
        F.count_if(F.col("prediction").isNotNull()).alias("n_pred"),
        F.count_if(F.col("prediction") == 1.0).alias("pred_pos"),
    )
    classes = F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("class")
    rows = agg.select("*", classes)
    is_pos = F.col("class") == 1.0
    true_n = F.when(is_pos, F.col("true_pos")).otherwise(F.col("n_true") - F.col("true_pos"))
    pred_n = F.when(is_pos, F.col("pred_pos")).otherwise(F.col("n_pred") - F.col("pred_pos"))
    return rows.select(
        "model", "class",
        ratio(true_n, F.col("n_true")).alias("true_share"),
        ratio(pred_n, F.col("n_pred")).alias("predicted_share"),
    )


def metrics_by_day(log: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """Hand-checked accuracy and class-1 F1 per model and UTC day of the batch."""
    scored = scored_lines(log, hand_labels).withColumn(
        "batch_ts", batch_timestamp(parse_batch_ms("batch_time"))
    ).filter(F.col("batch_ts").isNotNull()).withColumn("day", utc_date("batch_ts"))
    counts = confusion_counts(scored, ["model", "day"])
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))
    return counts.select(
        "model", "day", "n", "tp", "fp", "fn", "tn",
        ratio(tp + tn, n).alias("accuracy"),
        positive_f1(tp, fp, fn).alias("positive_f1"),
    )


def label_coverage(log: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """Per model: lines, labelled lines, multi-rater lines, ties and coverage."""
    a = attach_hand_labels(log, hand_labels)
    n_r = F.col("n_raters")
    agg = a.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(n_r >= 1).alias("n_labelled"),
        F.count_if(n_r >= 2).alias("n_multi"),
        F.count_if((n_r >= 1) & F.col("label").isNull()).alias("n_tied"),
    )
    n_true = F.col("n_labelled") - F.col("n_tied")
    return agg.select(
        "model", "n_lines", "n_labelled", "n_multi", "n_tied",
        n_true.alias("n_true"), ratio(n_true, F.col("n_lines")).alias("coverage"),
    )


def export_rows(log: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """Scored lines in the labelled-sample layout: time, text, prediction, label."""
    return scored_lines(log, hand_labels).select(
        "log_id", "model", F.col("batch_time").alias("time"), "text", "prediction", "label"
    )


def write_labelled_sample(rows: DataFrame, path: str) -> None:
    """One headerless CSV folder per model (``model=<name>``): time, text, prediction, label.

    Classes are written as ``0`` and ``1``.
    """
    from moodlens.sources.csv import LOSSLESS, write_csv

    out = rows.select(
        "model", "time", "text",
        F.col("prediction").cast("int").alias("prediction"),
        F.col("label").cast("int").alias("label"),
    )
    write_csv(out, path, dialect=LOSSLESS, partition_by=["model"])


# ------------------------------------------------------------------- log profiles


def log_batch_volume(log: DataFrame) -> DataFrame:
    """Lines, valid and positive predictions per model and batch."""
    p = parsed_log(log).filter(F.col("batch_ms").isNotNull())
    return p.groupBy("model", "batch_ms").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("prediction").isNotNull()).alias("n_valid"),
        F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
    ).select(
        "model", "batch_ms", batch_timestamp(F.col("batch_ms")).alias("batch_ts"),
        "n_lines", "n_valid", "n_positive",
    )


def model_disagreement(log: DataFrame, models=MODELS) -> DataFrame:
    """Messages scored in the same batch by several models with different classes."""
    lines = log.select(
        "model", "batch_time", "text", binary_class("prediction").alias("prediction")
    ).filter(
        F.col("batch_time").isNotNull() & F.col("text").isNotNull()
        & F.col("prediction").isNotNull()
    )
    aggs = []
    for m in models:
        pm = F.when(F.col("model") == m, F.col("prediction"))
        aggs += [F.min(pm).alias(f"min_{m}"), F.max(pm).alias(f"max_{m}")]
    g = lines.groupBy("batch_time", "text").agg(*aggs)
    cols = []
    for m in models:
        lo, hi = F.col(f"min_{m}"), F.col(f"max_{m}")
        cols.append(F.when(lo == hi, lo).alias(f"prediction_{m}"))
    out = g.select("batch_time", "text", *cols)
    preds = [F.col(f"prediction_{m}") for m in models]
    n_present = sum((p.isNotNull().cast("int") for p in preds), F.lit(0))
    lo = F.least(*preds)
    hi = F.greatest(*preds)
    return out.filter((n_present >= 2) & (lo != hi))


def review_sample(log: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable random sample of min(n, eligible) lines per model.

    Each eligible line gets a pseudo-random key from (seed, log_id); a model's
    sample is its ``n`` smallest keys. Spark keeps only each task's best ``n``
    per model before the shuffle, so a model with billions of lines sends at
    most ``n`` rows per task.
    """
    eligible = log.filter(
        binary_class("prediction").isNotNull() & F.col("text").isNotNull()
    ).withColumn("_key", F.xxhash64(F.lit(f"review:{seed}"), F.col("log_id")))
    picked = top_k_per_group(eligible, ["model"], [F.col("_key"), F.col("log_id")], n, "_rank")
    return picked.select("log_id", "model", "batch_time", "text", "prediction")


def error_prone_terms(log: DataFrame, hand_labels: DataFrame) -> DataFrame:
    """Per model and token: lines that hold it, errors among them, and how they compare with the model's usual rate.

    A ``lift`` above 1 marks a token on which the model errs more often than usual.
    """
    p, y = F.col("prediction"), F.col("label")
    lines = scored_lines(log, hand_labels).filter("text is not null")
    usual = lines.groupBy("model").agg(F.avg((p != y).cast("double")).alias("usual"))
    tokens = F.array_distinct(F.filter(text_tokens("text"), lambda t: t != ""))
    errors = F.col("n_false_positive") + F.col("n_false_negative")
    return (lines.select("model", "prediction", "label", F.explode_outer(tokens).alias("token")).filter("token is not null")
            .groupBy("model", "token").agg(
                F.count("*").alias("n_lines"),
                F.count_if((p == 1.0) & (y == 0.0)).alias("n_false_positive"),
                F.count_if((p == 0.0) & (y == 1.0)).alias("n_false_negative"))
            .withColumn("error_rate", errors / F.col("n_lines"))
            .join(usual.withColumnRenamed("model", "of_model"), F.col("model").eqNullSafe(F.col("of_model")))
            .select("model", "token", "n_lines", "n_false_positive", "n_false_negative", "error_rate",
                    F.when(F.col("usual") > 0, F.col("error_rate") / F.col("usual")).alias("lift")))
