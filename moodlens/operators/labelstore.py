"""A persistent hand-label table with idempotent upserts.

The table keeps every distinct submission (log_id, labeller, labelled_at,
label). An upsert appends only submissions it does not hold yet, found with a
left-anti join on (log_id, labeller, labelled_at), which identify a
submission. The current label of each (log_id, labeller) is derived from the
stored submissions, so the result does not depend on the order submissions
arrive in, and applying the same submissions again changes nothing.

Appending never rewrites earlier files, so the table grows by the new
submissions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlens.operators.audit import kept_labels
from moodlens.session import path_exists

SUBMISSION_COLS = ["log_id", "labeller", "label", "labelled_at"]
SUBMISSION_KEY = ["log_id", "labeller", "labelled_at"]


class LabelStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def submissions(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path)

    def upsert(self, incoming: DataFrame) -> int:
        """Add the incoming submissions the table does not hold; return how many."""
        new = incoming.select(*SUBMISSION_COLS).dropDuplicates(SUBMISSION_KEY)
        held = self.submissions()
        if held is not None:
            new = new.join(held.select(*SUBMISSION_KEY), SUBMISSION_KEY, "left_anti")
        new = new.persist()
        try:
            n = new.count()
            if n:
                new.write.mode("append").parquet(self.path)
        finally:
            new.unpersist()
        return n

    def current(self) -> DataFrame:
        """One row per (log_id, labeller): latest valid label and submission count."""
        held = self.submissions()
        if held is None:
            return self.spark.createDataFrame(
                [], "log_id bigint, labeller string, label double, "
                    "labelled_at timestamp, n_submissions bigint")
        return kept_labels(held)
