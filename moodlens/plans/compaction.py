"""Merging the small files of stream-scoring logs into few large ones per day.

A scoring job adds a folder of small CSV files every two minutes, one log folder
for each model. A compaction takes the batches added since the last one into a
Parquet table, by model and day of the stamp. Rows and the note of how far each log
was read become visible by one rename, so a compaction that breaks off anywhere
changes nothing, and the next one does its work. One compaction runs at a time.

Batches of a run are numbered in the order of their commits. So the note is one number
for each run, and batches taken in before are not even opened. Nothing is deleted
here: folders of batches that ``last_batches`` covers may be removed by whoever
owns the log, since neither a compaction nor ``logged_lines`` reads them again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.timefmt import utc_date
from moodlens.operators.runlog import stamp_ms
from moodlens.session import path_exists
from moodlens.sources.csv import read_csv
from moodlens.streaming.runner import commit, stage

_FIELDS = "batch_time string, text string, prediction string"
_BATCH = "run_id string, batch_id bigint"
_LINES = f"{_FIELDS}, {_BATCH}, model string, day date"
COLUMNS = ["model", "day", "batch_time", "text", "prediction"]


def _committed(spark: SparkSession, path: str, part: str, schema: str) -> DataFrame:
    if not path_exists(spark, f"{path}/step=0"):
        return spark.createDataFrame([], f"{schema}, step bigint")
    return (spark.read.schema(f"{schema}, step bigint").option("basePath", path)
            .parquet(f"{path}/step=*/part={part}"))


def last_batches(spark: SparkSession, path: str) -> DataFrame:
    """The last batch taken in of each model's runs, and the compaction (``step``) that did so."""
    return _committed(spark, path, "taken", f"model string, {_BATCH}").groupBy("model", "run_id").agg(
        F.max("batch_id").alias("batch_id"), F.max("step").alias("step"))


def _new_lines(spark: SparkSession, logs: dict[str, str], taken: list) -> DataFrame:
    """Lines of the batches that come after the ``taken`` ones."""
    parts = [spark.createDataFrame([], _LINES)]
    for model, folder in logs.items():
        if path_exists(spark, folder):
            # Both columns are folder names, so this condition picks folders.
            later = [(F.col("run_id") != t.run_id) | (F.col("batch_id") > t.batch_id) for t in taken if t.model == model]
            lines = read_csv(spark, folder, f"{_FIELDS}, {_BATCH}").filter(reduce(lambda a, b: a & b, later, F.lit(True)))
            day = utc_date(F.timestamp_millis(stamp_ms("batch_time", max_digits=14)))
            parts.append(lines.withColumn("model", F.lit(model)).withColumn("day", day))
    return reduce(DataFrame.unionByName, parts)


def compacted_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines taken in so far; ``day`` is null where the stamp is not a time."""
    return _committed(spark, path, "lines", _LINES).select(*COLUMNS)


def logged_lines(spark: SparkSession, logs: dict[str, str], path: str) -> DataFrame:
    """Every line of the logs: those taken in, and those still in small files."""
    taken = last_batches(spark, path).collect()
    return compacted_lines(spark, path).unionByName(_new_lines(spark, logs, taken).select(*COLUMNS))


def compact_logs(spark: SparkSession, logs: dict[str, str], path: str) -> DataFrame:
    """Take new batches of ``logs`` (model name to log folder) into the table at ``path``.

    Returns all lines taken in so far, repeated ones included. A day's lines of one
    model go to one file, or to several of the size that adaptive execution aims at
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), so a busy day isn't written by one task.
    """
    taken = last_batches(spark, path).collect()
    new = _new_lines(spark, logs, taken)
    if not new.isEmpty():
        staged = stage(path)
        new.hint("rebalance", "model", "day").write.partitionBy("model", "day").parquet(f"{staged}/part=lines")
        written = spark.read.schema(_LINES).parquet(f"{staged}/part=lines")
        written.groupBy("model", "run_id").agg(F.max("batch_id").alias("batch_id")).write.parquet(f"{staged}/part=taken")
        commit(spark, staged, f"{path}/step={max((t.step for t in taken), default=-1) + 1}")
    return compacted_lines(spark, path)
