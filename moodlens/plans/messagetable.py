"""The table of feed messages with the sentiment that a live run logged for them.

Feed and log grow all the time, and a message's log line may come before or after
the message itself. So each refresh adds only what is new to a folder of committed
batches: arrivals not seen before, and the lowest and highest class logged for
a message. Reading puts these together, which gives the same rows whatever the
order and number of deliveries. A refresh that finds nothing new writes nothing, and
one that breaks off leaves nothing that readers see. One refresh runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.labels import binary_class
from moodlens.streaming.runner import commit, read_batches, stage

SCHEMA = "msg_id bigint, arrived_at timestamp, author string, lang string, text string, low double, high double"


def scored_messages(spark: SparkSession, path: str) -> DataFrame:
    """One row per message: its earliest arrival, how often it arrived, and its class.

    ``prediction`` is null where no valid class was logged or where classes differ.
    """
    return read_batches(spark, path, SCHEMA).groupBy("msg_id").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.min_by(F.struct("author", "lang", "text"), "arrived_at").alias("first"),
        F.count("arrived_at").alias("n_arrivals"), F.min("low").alias("low"), F.max("high").alias("high"),
    ).filter("arrived_at is not null").select(
        "msg_id", "arrived_at", "first.author", "first.lang", "first.text", "n_arrivals",
        F.when(F.col("low") == F.col("high"), F.col("low")).alias("prediction"))


def refresh_scored_messages(feed: DataFrame, log: DataFrame, path: str) -> DataFrame:
    """Take new rows of ``feed`` and ``log`` into the table at ``path`` and return all of it.

    Both may repeat rows that were delivered before. What the table holds is compared by
    ids, times and classes only; stored texts are neither read nor written again.
    """
    spark = feed.sparkSession
    known = read_batches(spark, path, SCHEMA)
    arrivals = (feed.select("msg_id", "arrived_at", "author", "lang", F.col("value").alias("text"))
                .join(known.select("msg_id", "arrived_at"), ["msg_id", "arrived_at"], "left_anti")
                .dropDuplicates(["msg_id", "arrived_at"]))
    value = binary_class("prediction")
    classes = (log.filter(value.isNotNull()).groupBy("msg_id").agg(F.min(value).alias("low"), F.max(value).alias("high"))
               .join(known.select("msg_id", "low", "high"), ["msg_id", "low", "high"], "left_anti"))
    staged = stage(path)
    arrivals.unionByName(classes, allowMissingColumns=True).write.parquet(staged)
    if not spark.read.parquet(staged).isEmpty():
        last = known.agg(F.max("batch_id")).first()[0]
        commit(spark, staged, f"{path}/run_id=refresh/batch_id={0 if last is None else last + 1}")
    return scored_messages(spark, path)
