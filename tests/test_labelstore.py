"""The persistent hand-label table: order-independent, idempotent upserts."""

from __future__ import annotations

import tempfile

from moodlens.operators.audit import kept_labels
from moodlens.operators.labelstore import LabelStore
from moodlens.sources.tables import hand_labels


def test_upsert_idempotent_and_order_free(spark, odd_dir):
    labels = hand_labels(spark, odd_dir)
    first, second = labels.randomSplit([0.5, 0.5], seed=3)
    a = LabelStore(spark, tempfile.mkdtemp(prefix="labels-a-") + "/t")
    a.upsert(first)
    a.upsert(second)
    once = sorted(a.current().collect())
    assert a.upsert(labels) == 0
    assert sorted(a.current().collect()) == once
    b = LabelStore(spark, tempfile.mkdtemp(prefix="labels-b-") + "/t")
    b.upsert(second)
    b.upsert(first)
    assert sorted(b.current().collect()) == once
    assert once == sorted(kept_labels(labels).collect())
