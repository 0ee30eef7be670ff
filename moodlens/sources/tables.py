"""Reading the workload's tables.

Tables are Parquet, one folder or file per table, named after the table. The
readers return lazy DataFrames; Catalyst prunes columns and pushes filters into
the scan, so callers should select only what they use.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# The workload's tables.
LABELLED_POSTS = "labelled_posts"
STREAM_MESSAGES = "stream_messages"
SCORING_LOG = "scoring_log"
PREDICTION_LOG = "prediction_log"
HAND_LABELS = "hand_labels"
STOP_WORDS = "stop_words"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def labelled_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LABELLED_POSTS)


def stream_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STREAM_MESSAGES)


def scoring_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCORING_LOG)


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PREDICTION_LOG)


def hand_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HAND_LABELS)


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STOP_WORDS)


def input_files(table: DataFrame) -> list[str]:
    """The files that a table is read from, in order of name, as paths for a reader."""
    return sorted(unquote(file) for file in table.inputFiles())
