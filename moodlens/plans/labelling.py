"""Choosing the messages that people should label next."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlens.functions.text import clean_text, trim_edges
from moodlens.operators.audit import attach_hand_labels


def wording(text: str) -> Column:
    """What the model sees of a text: messages of one wording need one label."""
    return F.lower(clean_text(text))


def select_messages_to_label(model: PipelineModel, feed: DataFrame, log: DataFrame, labels: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` wordings of the feed whose probability of class 1 is nearest to one half.

    Blank wordings and those of logged lines with a true label are left out. Each row
    shows the wording's earliest message and how many messages have it. A
    frequent wording is counted on each task first and scored once.
    """
    known = attach_hand_labels(log, labels).filter("label is not null and text is not null").select(wording("text").alias("form")).distinct()
    messages = feed.select(wording("value").alias("form"), "msg_id", "arrived_at", "value").filter(trim_edges("form") != "")
    first = F.min(F.struct("arrived_at", "msg_id", F.col("value").alias("text"))).alias("first")
    forms = (messages.groupBy("form", "msg_id").agg(first)
             .groupBy("form").agg(F.min("first").alias("first"), F.count("*").alias("n_messages"))
             .join(known, "form", "left_anti").select("first.msg_id", "first.text", "n_messages"))
    scored = model.transform(forms).select("msg_id", "text", "n_messages", vector_to_array("probability")[1].alias("probability"))
    nearest = [F.abs(F.col("probability") - 0.5), F.col("msg_id")]
    # Only the n rows that are left reach the window.
    return scored.orderBy(*nearest).limit(n).select(
        F.row_number().over(Window.orderBy(*nearest)).alias("rank"), "msg_id", "text", "n_messages", "probability")
