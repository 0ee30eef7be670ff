"""The command-line jobs: train from CSV, score a folder of lines, score a table."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from moodlens import cli
from moodlens.sources.csv import HELD_OUT_SCHEMA, read_csv
from moodlens.sources.models import latest_version


def test_train_then_score(spark):
    # Made-up posts: words that decide the class plus shared filler.
    rng = np.random.default_rng(3)
    d = tempfile.mkdtemp(prefix="cli-")
    with open(os.path.join(d, "posts.csv"), "w") as f:
        f.write("text,label\n")
        for i in range(200):
            pos = i % 2 == 1
            words = list(rng.choice(["the", "a", "day", "so", "we"], 3)) + \
                list(rng.choice(["great", "happy", "love"] if pos else ["awful", "sad", "hate"], 2))
            f.write(f"\"{' '.join(words)} #{i}!!\",{1 if pos else 0}\n")
        f.write("\"no class\",maybe\n")
    cli.main(["train", "--family", "lr", "--input", f"{d}/posts.csv", "--model", f"{d}/model",
              "--predictions", f"{d}/held-out"], spark=spark)
    assert latest_version(spark, f"{d}/model") is not None
    held = read_csv(spark, f"{d}/held-out", HELD_OUT_SCHEMA)
    assert held.count() > 0
    assert held.filter(F.col("label") == F.col("prediction")).count() / held.count() > 0.9

    os.makedirs(f"{d}/lines")
    with open(f"{d}/lines/part-0.txt", "w") as f:
        f.write("what a great happy day\nso sad and awful\n\n")
    cli.main(["score-stream", "--model", f"{d}/model", "--lines", f"{d}/lines",
              "--log", f"{d}/log", "--checkpoint", f"{d}/ck"], spark=spark)
    log = read_csv(spark, f"{d}/log", "time string, text string, prediction double")
    got = {r.text: r.prediction for r in log.collect()}
    assert got["what a great happy day"] == 1.0 and got["so sad and awful"] == 0.0
    assert len(got) == 3 and all(r.time.endswith("0000 ms") for r in log.collect())

    spark.createDataFrame([(1, "love it"), (2, None)], "msg_id bigint, value string") \
        .withColumn("arrived_at", F.current_timestamp()).write.parquet(f"{d}/feed")
    cli.main(["score-table", "--model", f"{d}/model", "--input", f"{d}/feed",
              "--output", f"{d}/scored"], spark=spark)
    assert spark.read.parquet(f"{d}/scored").count() == 2


def test_train_with_stop_words(spark):
    # Made-up posts and a made-up stop-word list.
    d = tempfile.mkdtemp(prefix="cli-sw-")
    with open(os.path.join(d, "posts.csv"), "w") as f:
        f.write("text,label\n")
        for i in range(120):
            f.write(f"the day was {'great' if i % 2 else 'awful'} {i},{i % 2}\n")
    with open(os.path.join(d, "stop.txt"), "w") as f:
        f.write("the\nwas\ndon't\n")
    cli.main(["train", "--family", "lr", "--input", f"{d}/posts.csv", "--model", f"{d}/model",
              "--predictions", f"{d}/held-out", "--stop-words", f"{d}/stop.txt"], spark=spark)
    from moodlens.sources.models import load_model

    stages = load_model(spark, f"{d}/model").stages
    remover = [s for s in stages if type(s).__name__ == "StopWordsRemover"]
    assert remover and sorted(remover[0].getStopWords()) == ["dont", "the", "was"]
