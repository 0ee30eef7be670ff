"""Validation and profiling of labelled training corpora.

A corpus row has ``row_id``, ``corpus``, ``text`` and a raw ``label`` string.
Training uses a row only when its text is present and its label is a class;
everything else is set aside with a reason so it can be counted and inspected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.labels import corpus_label, numeric_value
from moodlens.functions.text import clean_text, code_point_length, text_tokens
from moodlens.operators.topk import top_k_per_group

REASON_NULL_TEXT = "null_text"
REASON_BAD_LABEL = "bad_label"


def label_cast(posts: DataFrame) -> DataFrame:
    """Raw label, its numeric value, class and validity for every row."""
    return posts.select(
        "row_id",
        F.col("label").alias("raw"),
        numeric_value("label").alias("value"),
        corpus_label("label").alias("label"),
    ).withColumn("valid", F.col("label").isNotNull())


def reject_reason(text: Column, label: Column) -> Column:
    """Why a corpus row cannot be trained on, or null when it can."""
    return (
        F.when(text.isNull(), F.lit(REASON_NULL_TEXT))
        .when(label.isNull(), F.lit(REASON_BAD_LABEL))
    )


@dataclass
class CorpusSplit:
    """Accepted rows (row_id, corpus, text, label) and rejected rows with reason."""

    accepted: DataFrame
    rejected: DataFrame


def load_labelled_corpus(posts: DataFrame) -> CorpusSplit:
    """Cast labels and separate trainable rows from rejected ones.

    Both outputs derive from one projection; persist ``posts`` first when both
    are written, so the source is scanned once.
    """
    typed = posts.select(
        "row_id", "corpus", "text", F.col("label").alias("raw_label"),
        corpus_label("label").alias("label"),
    ).withColumn("reason", reject_reason(F.col("text"), F.col("label")))
    accepted = typed.filter(F.col("reason").isNull()).select(
        "row_id", "corpus", "text", "label"
    )
    rejected = typed.filter(F.col("reason").isNotNull()).select(
        "row_id", "corpus", "text", "raw_label", "reason"
    )
    return CorpusSplit(accepted, rejected)


def accepted_rows(posts: DataFrame) -> DataFrame:
    return load_labelled_corpus(posts).accepted


def rejection_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per corpus and reason."""
    return rejected.groupBy("corpus", "reason").agg(F.count(F.lit(1)).alias("n"))


def class_balance(posts: DataFrame) -> DataFrame:
    """Rows per corpus and class (null for unusable labels) with their share."""
    per_class = posts.groupBy("corpus", corpus_label("label").alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("corpus"))
    return per_class.withColumn("share", F.col("n") / total)


def label_value_profile(posts: DataFrame) -> DataFrame:
    """Every raw label string per corpus, its count, class and validity."""
    return (
        posts.groupBy("corpus", F.col("label").alias("raw"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("label", corpus_label("raw"))
        .withColumn("valid", F.col("label").isNotNull())
    )


def corpus_text_stats(posts: DataFrame) -> DataFrame:
    """Size, missing and repeated texts, lengths and token counts per corpus."""
    has_text = F.col("text").isNotNull()
    rows = posts.select(
        "corpus", "text",
        F.when(has_text, code_point_length("text")).alias("chars"),
        F.when(has_text, F.size(text_tokens("text"))).alias("tokens"),
        F.when(has_text, (clean_text("text") == "").cast("int")).alias("empty_clean"),
    )
    return rows.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("text").isNull()).alias("n_null_text"),
        F.countDistinct("text").alias("n_distinct_text"),
        F.avg("chars").alias("avg_chars"),
        F.max("chars").cast("bigint").alias("max_chars"),
        F.avg("tokens").alias("avg_tokens"),
        F.coalesce(F.sum("empty_clean"), F.lit(0)).cast("bigint").alias("n_empty_clean"),
    )


def majority_baseline(accepted: DataFrame) -> DataFrame:
    """Scores of always predicting each corpus's majority class (1.0 on a tie)."""
    counts = accepted.groupBy("corpus").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count_if(F.col("label") == 1.0).alias("n_pos"),
    )
    majority = F.when(F.col("n_pos") * 2 >= F.col("n_valid"), F.lit(1.0)).otherwise(F.lit(0.0))
    p = F.when(majority == 1.0, F.col("n_pos")).otherwise(F.col("n_valid") - F.col("n_pos")) / F.col("n_valid")
    return (
        counts.withColumn("majority_label", majority)
        .withColumn("p", p)
        .select(
            "corpus", "n_valid", "majority_label", "p",
            F.col("p").alias("accuracy"),
            (F.col("p") * 2 * F.col("p") / (F.col("p") + 1)).alias("weighted_f1"),
            F.when(F.col("majority_label") == 1.0, 2 * F.col("p") / (F.col("p") + 1))
            .otherwise(F.lit(0.0)).alias("positive_f1"),
        )
    )


def text_form(text: Column | str) -> Column:
    """What the features see of a text: its cleaned form, lower-cased."""
    return F.lower(clean_text(text))


def conflicting_corpus_labels(accepted: DataFrame) -> DataFrame:
    """Texts (by feature form) labelled both 0 and 1 within one corpus."""
    return (
        accepted.groupBy("corpus", text_form("text").alias("form"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("label") == 1.0).alias("n_positive"),
        )
        .filter((F.col("n_positive") > 0) & (F.col("n_positive") < F.col("n_rows")))
    )


def top_terms_by_class(accepted: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tokens found in most rows of each (corpus, class)."""
    # explode_outer: a plain explode makes the optimizer add a "has tokens"
    # filter that repeats the whole tokenizing expression at the scan.
    doc_tokens = accepted.select(
        "corpus", "label", F.explode_outer(F.array_distinct(text_tokens("text"))).alias("token")
    ).filter(F.col("token").isNotNull() & (F.col("token") != ""))
    df = doc_tokens.groupBy("corpus", "label", "token").agg(F.count(F.lit(1)).alias("df"))
    ranked = top_k_per_group(
        df, ["corpus", "label"], [F.col("df").desc(), F.col("token").asc()], k
    )
    return ranked.select("corpus", "label", F.col("rank").cast("int"), "token", "df")
