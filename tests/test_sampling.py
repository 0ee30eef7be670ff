"""Train/test sides, folds and the review sample."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from moodlens.operators import audit, corpus, sampling
from moodlens.session import partitions_for_rows
from moodlens.sources.tables import labelled_posts, prediction_log


def test_split_laws(spark, small_dir):
    acc = corpus.accepted_rows(labelled_posts(spark, small_dir))
    sides = sampling.train_test_split(acc)
    again = sampling.train_test_split(acc.repartition(7))
    assert sides.count() == acc.count() == sides.select("row_id").distinct().count()
    assert sorted(sides.collect()) == sorted(again.collect())
    by_text = acc.join(sides, "row_id").groupBy("text").agg(F.countDistinct("side").alias("k"))
    assert by_text.filter("k > 1").count() == 0
    d = by_text.count()
    train_texts = acc.join(sides, "row_id").filter("side = 'train'").select("text").distinct().count()
    assert abs(train_texts / d - 0.7) <= max(0.01, 3 * math.sqrt(0.21 / d))


def test_fold_laws(spark, small_dir):
    acc = corpus.accepted_rows(labelled_posts(spark, small_dir))
    folds = sampling.fold_assignment(acc)
    train = sampling.train_test_split(acc).filter("side = 'train'")
    assert folds.count() == train.count()
    joined = acc.join(folds, "row_id")
    assert joined.groupBy("text").agg(F.countDistinct("fold").alias("k")).filter("k > 1").count() == 0
    d = joined.select("text").distinct().count()
    shares = joined.dropDuplicates(["text"]).groupBy("fold").count().collect()
    assert sorted(r.fold for r in shares) == [0, 1, 2, 3, 4]
    for r in shares:
        assert abs(r["count"] / d - 0.2) <= max(0.01, 3 * math.sqrt(0.16 / d))
    assert sorted(sampling.fold_assignment(acc.repartition(3)).collect()) == sorted(folds.collect())


def test_review_sample(spark, odd_dir):
    log = prediction_log(spark, odd_dir)
    s1 = audit.review_sample(log, 100, 7)
    s2 = audit.review_sample(log.repartition(5), 100, 7)
    assert sorted(s1.collect()) == sorted(s2.collect())
    eligible = log.filter(audit.binary_class("prediction").isNotNull() & F.col("text").isNotNull())
    per_model = {r.model: r["count"] for r in eligible.groupBy("model").count().collect()}
    got = {r.model: r["count"] for r in s1.groupBy("model").count().collect()}
    assert got == {m: min(100, n) for m, n in per_model.items()}
    assert s1.select("log_id").distinct().count() == s1.count()
    small = audit.review_sample(log, 5, 1)
    assert small.count() == 5 * len(per_model)
    assert sorted(r.log_id for r in small.collect()) != sorted(
        r.log_id for r in audit.review_sample(log, 5, 2).collect())


def test_training_partitions_fill_the_cores_before_their_number_grows():
    rows = (0, 50_000, 50_001, 600_000, 6_000_000, 6_000_001, 60_000_000)
    assert [partitions_for_rows(n, cores=12) for n in rows] == [1, 1, 2, 12, 12, 13, 120]
