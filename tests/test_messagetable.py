"""The table of scored messages and reports on it, on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from moodlens.operators.audit import error_prone_terms
from moodlens.operators.feed import hashtag_sentiment
from moodlens.plans.messagetable import refresh_scored_messages
from moodlens.session import path_exists
from moodlens.sources.tables import scoring_log, stream_messages


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_deliveries_gives_the_same_rows(spark, odd_dir, tmp_path, seed):
    feed, log = stream_messages(spark, odd_dir), scoring_log(spark, odd_dir)
    whole = refresh_scored_messages(feed, log, f"{tmp_path}/whole")
    rng = random.Random(seed)
    # Parts overlap, and some log lines come before their messages.
    part = lambda table, k: table.filter(F.pmod(F.xxhash64(*table.columns), F.lit(4)).isin(k, (k + 1) % 4))
    deliveries = [(part(feed, k), log.limit(0)) for k in range(4)] + [(feed.limit(0), part(log, k)) for k in range(4)]
    rng.shuffle(deliveries)
    for new_feed, new_log in deliveries:
        got = refresh_scored_messages(new_feed, new_log, f"{tmp_path}/parts")
    assert whole.count() == got.count() > 0
    assert whole.exceptAll(got).isEmpty() and got.exceptAll(whole).isEmpty()


def test_a_repeated_refresh_writes_nothing(spark, odd_dir, tmp_path):
    feed, log = stream_messages(spark, odd_dir), scoring_log(spark, odd_dir)
    for _ in range(2):
        refresh_scored_messages(feed, log, str(tmp_path))
    assert path_exists(spark, f"{tmp_path}/run_id=refresh/batch_id=0")
    assert not path_exists(spark, f"{tmp_path}/run_id=refresh/batch_id=1")


def test_what_counts_as_a_hashtag(spark):
    texts = [("#a#b &#39; x#no ##Twice #TWICE", 1.0), ("#twice, #é_1!", None), ("#twice", 0.0), (None, 1.0), ("# #", 1.0)]
    messages = spark.createDataFrame(texts, "text string, prediction double").withColumn("arrived_at", F.timestamp_seconds(F.lit(5)))
    got = {r.hashtag: tuple(r)[2:] for r in hashtag_sentiment(messages).collect()}
    assert got == {"a": (1, 1, 1, 1.0), "twice": (3, 2, 1, 0.5), "é_1": (1, 0, 0, None)}


def test_terms_of_a_model_without_errors_have_no_lift(spark):
    lines = [("1", "lr", "Good good day", "1"), ("2", "lr", "bad day", "1"), ("3", "lr", " !", "0"), ("4", "rf", "day", "0"), ("5", "rf", None, "1")]
    log = spark.createDataFrame(lines, "log_id string, model string, text string, prediction string").withColumn("batch_time", F.lit(""))
    labels = spark.createDataFrame([(k, "x", str(v)) for k, v in zip("12345", (1, 0, 0, 0, 0))], "log_id string, labeller string, label string")
    got = {(r.model, r.token): tuple(r)[2:] for r in error_prone_terms(log, labels.withColumn("labelled_at", F.current_timestamp())).collect()}
    assert got.pop(("lr", "day")) == (2, 1, 0, 0.5, pytest.approx(1.5))
    assert got.pop(("lr", "bad")) == (1, 1, 0, 1.0, pytest.approx(3.0))
    assert got == {("lr", "good"): (1, 0, 0, 0.0, 0.0), ("rf", "day"): (1, 0, 0, 0.0, None)}
