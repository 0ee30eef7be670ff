"""Streaming jobs: replay in several micro-batches, compare with batch results,
and restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from moodlens.functions.text import clean_text
from moodlens.functions.timefmt import batch_end
from moodlens.operators import feed
from moodlens.plans import backfill
from moodlens.plans.pipeline import LR, feature_model_stages, fitted_pipeline, prep_stages, tail_pipeline
from moodlens.plans.scoring import author_predicted_sentiment, score_messages
from moodlens.sources.tables import stream_messages
from moodlens.streaming.runner import (
    land_in_arrival_order, parquet_stream, run,
)


@pytest.fixture(scope="module")
def replay_dir(spark, odd_dir):
    """The odd feed landed as six files of consecutive arrival ranges."""
    folder = tempfile.mkdtemp(prefix="feed-replay-") + "/landed"
    return land_in_arrival_order(stream_messages(spark, odd_dir), folder, pieces=6)


def test_landed_files_follow_arrival_order(spark, replay_dir):
    names = sorted(n for n in os.listdir(replay_dir) if n.startswith("part-"))
    assert len(names) == 6
    mtimes = [os.path.getmtime(os.path.join(replay_dir, n)) for n in names]
    assert mtimes == sorted(mtimes) and len(set(mtimes)) == 6
    ranges = [spark.read.parquet(os.path.join(replay_dir, n)).agg(
        F.min("arrived_at"), F.max("arrived_at")).first() for n in names]
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def _dirs():
    base = tempfile.mkdtemp(prefix="stream-job-")
    return f"{base}/out", f"{base}/checkpoint"


def _stream(spark, replay_dir):
    return parquet_stream(spark, replay_dir, max_files_per_trigger=1)


def brute_force_dedupe(rows, horizon_us=3_600_000_000):
    by_id = {}
    for r in rows:
        by_id.setdefault(r.msg_id, {})[r.arrived_at] = r
    kept = []
    for arrivals in by_id.values():
        times = sorted(arrivals)
        for i, t in enumerate(times):
            if i == 0 or (t - times[i - 1]).total_seconds() * 1e6 > horizon_us:
                kept.append(arrivals[t])
    return kept


def _feed_file(spark, folder, *arrivals):
    # Made-up messages, one file per call.
    rows = [(i, a, a, "ann", "en", "hello") for i, a in arrivals]
    spark.createDataFrame(rows, "msg_id long, a string, s string, author string, lang string, value string").select(
        "msg_id", F.to_timestamp("a").alias("arrived_at"), F.to_timestamp("s").alias("sent_at"),
        "author", "lang", "value").coalesce(1).write.mode("append").parquet(folder)


def _tiny_model(spark, happy):
    # Made-up training rows: two word groups that decide the class.
    rows = [(f"so happy great day {i}", happy) for i in range(30)] + \
           [(f"so sad awful day {i}", 1.0 - happy) for i in range(30)]
    df = spark.createDataFrame(rows, "text string, label double")
    prep, terms = prep_stages()
    ready = df
    for st in prep:
        ready = st.transform(ready)
    stages = feature_model_stages(terms, LR)
    stages.hashing.setNumFeatures(1000)
    tail = tail_pipeline(stages).fit(ready)
    return fitted_pipeline(prep, tail)


@pytest.fixture(scope="module")
def tiny_model(spark):
    return _tiny_model(spark, 1.0)


@pytest.fixture(scope="module")
def opposite_model(spark):
    return _tiny_model(spark, 0.0)


def test_share_per_sender_counts_copies_once(spark, tiny_model):
    # Made-up feed: "ann" has a copy and a re-delivery, "bob" too few messages.
    arrivals = [(1, 10, "ann", "good"), (1, 10, "ann", "good"), (1, 20, "ann", "good"), (2, 10, "ann", "bad"), (3, 10, "bob", "good"),
                (4, 10, None, "good"), (5, 10, None, "good"), (6, 10, None, "good")]
    rows = spark.createDataFrame(arrivals, "msg_id long, s long, author string, value string").withColumn("arrived_at", F.timestamp_seconds("s"))
    scored = {r.msg_id: r.prediction for r in score_messages(tiny_model, rows).collect()}
    positive = 2 * int(scored[1]) + int(scored[2])
    got = author_predicted_sentiment(tiny_model, rows, min_rows=3).collect()
    assert [tuple(r) for r in got] == [("ann", 3, positive, positive / 3)]


def test_stream_scoring_does_not_shuffle(spark, replay_dir, tiny_model):
    batch = score_messages(tiny_model, spark.read.parquet(replay_dir))
    assert "Exchange" not in batch._jdf.queryExecution().executedPlan().toString()


def test_batch_end_on_boundary(spark):
    df = spark.createDataFrame([("2026-02-01 00:04:26.179",), ("2026-02-01 00:06:00",)], "s string")
    got = [r.b for r in df.select(batch_end(F.to_timestamp("s")).cast("string").alias("b")).collect()]
    assert got == ["2026-02-01 00:06:00", "2026-02-01 00:08:00"]


@pytest.fixture
def missed(spark):
    # Made-up messages, some re-delivered, and the log of a run that scored some of them.
    base = tempfile.mkdtemp(prefix="missed-")
    _feed_file(spark, f"{base}/feed", (1, "2026-02-01 10:00:00"), (2, "2026-02-01 10:02:00"), (2, "2026-02-01 10:01:59"),
               (2, "2026-02-01 10:01:59"), (3, "2026-02-01 10:00:00"), (4, "2026-02-01 10:00:00"))
    log = spark.createDataFrame([(1, " 1.0"), (3, "nan"), (3, None), (9, "1"), (4, ""), (4, "0")], "msg_id long, prediction string")
    return spark.read.parquet(f"{base}/feed"), log, f"{base}/backfilled"


def test_missed_messages_are_added_once(spark, tiny_model, missed):
    feed, log, path = missed
    for _ in range(2):
        got = backfill.backfill_missed(tiny_model, feed, log, path)
        assert sorted((r.msg_id, r.batch_time) for r in got.collect()) == [(2, "1769940120000 ms"), (3, "1769940120000 ms")]
    more = feed.unionAll(feed.filter("msg_id = 1").withColumn("msg_id", F.lit(7).cast("long")))
    assert sorted(r.msg_id for r in backfill.backfill_missed(tiny_model, more, log, path).collect()) == [2, 3, 7]


def test_a_backfill_that_dies_before_its_commit_is_made_up_for(tiny_model, missed, monkeypatch):
    def dies(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(backfill, "commit", dies)
        with pytest.raises(KeyboardInterrupt):
            backfill.backfill_missed(tiny_model, *missed)
    assert sorted(r.msg_id for r in backfill.backfill_missed(tiny_model, *missed).collect()) == [2, 3]
