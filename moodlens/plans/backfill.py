"""Scoring the messages that a live scoring run missed.

The lines found are added to a folder of committed batches beside the run's log.
Each run looks for messages that neither the log nor an earlier backfill has
scored, writes them to a folder that readers ignore, and moves it into place when
it is complete. So a run that is repeated, or begun again after a crash at any
point, adds no line twice. One backfill of a log runs at a time.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.labels import binary_class
from moodlens.functions.timefmt import batch_end_ms, batch_stamp
from moodlens.plans.training import predict
from moodlens.streaming.runner import commit, read_batches, stage

LOG_SCHEMA = "msg_id bigint, batch_time string, text string, prediction double"


def missed_messages(feed: DataFrame, scored_ids: DataFrame) -> DataFrame:
    """The earliest arrival (``msg_id``, ``arrived_at``, ``text``) of each message not in ``scored_ids``.

    Ids and times are compared first; texts are read for missed messages only. Each
    message is one row before the joins, however often it arrived or was logged.
    """
    first = feed.groupBy("msg_id").agg(F.min("arrived_at").alias("arrived_at"))
    missed = first.join(scored_ids.select("msg_id").distinct(), "msg_id", "left_anti")
    return (feed.select("msg_id", "arrived_at", F.col("value").alias("text"))
            .join(missed, ["msg_id", "arrived_at"]).dropDuplicates(["msg_id"]))


def backfill_missed(model: PipelineModel, feed: DataFrame, log: DataFrame, backfill_path: str) -> DataFrame:
    """Score what ``log`` (``msg_id``, ``prediction`` as text) lacks and add it to ``backfill_path``.

    A message is missed when none of its log lines has a valid prediction. Its new
    line carries the stamp that the live run should have given its first arrival.
    Returns all lines ever added there.
    """
    spark = feed.sparkSession
    earlier = read_batches(spark, backfill_path, LOG_SCHEMA)
    scored = log.filter(binary_class("prediction").isNotNull()).select("msg_id").unionAll(earlier.select("msg_id"))
    rows = missed_messages(feed, scored).withColumn("batch_time", batch_stamp(batch_end_ms("arrived_at")))
    staged = stage(backfill_path)
    predict(model, rows).select("msg_id", "batch_time", "text", "prediction").write.parquet(staged)
    if not spark.read.parquet(staged).isEmpty():
        last = earlier.agg(F.max("batch_id")).first()[0]
        commit(spark, staged, f"{backfill_path}/run_id=backfill/batch_id={0 if last is None else last + 1}")
    return read_batches(spark, backfill_path, LOG_SCHEMA).select("msg_id", "batch_time", "text", "prediction")
