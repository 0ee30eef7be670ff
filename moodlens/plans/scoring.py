"""Batch scoring of stored messages with a saved sentiment model.

Scoring is one narrow stage per partition: clean, tokenize, hash, weight and
predict run as JVM expressions and MLlib transformers, with no shuffle. The
model's parameters ship to tasks with the plan; the data never passes through
the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.plans.training import predict


def score_messages(model: PipelineModel, feed: DataFrame,
                   keep: tuple[str, ...] = ("msg_id", "arrived_at")) -> DataFrame:
    """``keep`` columns, ``text`` (the line unchanged) and the predicted class.

    Null or blank lines are scored like ''.
    """
    rows = feed.select(*keep, F.col("value").alias("text"))
    return predict(model, rows).select(*keep, "text", "prediction")


def score_table_batch(model: PipelineModel, feed: DataFrame, out_path: str | None = None) -> DataFrame:
    """Score every stored message; optionally write the predictions as Parquet."""
    scored = score_messages(model, feed)
    if out_path:
        scored.write.mode("errorifexists").parquet(out_path)
        return feed.sparkSession.read.parquet(out_path)
    return scored


def author_predicted_sentiment(model: PipelineModel, feed: DataFrame,
                               min_rows: int = 50) -> DataFrame:
    """Positive share per sender with at least ``min_rows`` messages.

    Exact copies (same msg_id and arrival) count once; re-deliveries count again.
    The per-sender count is a partial-then-final aggregate, so the sender that
    floods the feed is summed on every task before one small merge.
    """
    rows = feed.filter(F.col("author").isNotNull()).dropDuplicates(["msg_id", "arrived_at"])
    scored = score_messages(model, rows, keep=("author",))
    agg = scored.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") == 1.0).alias("n_positive"),
    )
    return agg.filter(F.col("n_rows") >= min_rows).select(
        "author", "n_rows", "n_positive",
        (F.col("n_positive") / F.col("n_rows")).alias("positive_share"),
    )
