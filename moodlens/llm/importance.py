"""Resampling a corpus towards a target by importance weights.

Two generative models over hashed words and word pairs, one of the target texts
and one of the whole corpus, give every document the log-ratio of its
probabilities. Adding Gumbel noise and keeping the largest sums draws documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.sharding import find_splitters
from moodlens.llm.storage import stored
from moodlens.llm.words import U64, Words, mix, slices

BUCKETS = 10_000


def _features(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every word and every pair of neighbouring words."""
    w = Words(texts, lower=True)
    first, pairs = w.grams(2)
    return (np.concatenate((w.doc, w.doc[first])),
            (np.concatenate((w.hash, pairs)) % U64(BUCKETS)).astype(np.int64))


def _counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    corpus, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for frame in slices(frames, "text"):
        docs, buckets = _features(frame["text"])
        corpus += np.bincount(buckets, minlength=BUCKETS)
        target += np.bincount(buckets[frame["wanted"].to_numpy(bool)[docs]], minlength=BUCKETS)
    yield pd.DataFrame({"bucket": np.arange(BUCKETS), "corpus": corpus, "target": target})


def resample(docs: DataFrame, target_ids: DataFrame, share: float, seed: int = 3,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``share`` of the documents so that they resemble those in ``target_ids`` (``doc_id``).

    Both models count all their documents. Returns ``doc_id``,
    ``log_weight``, ``sampling_key`` (the weight with noise) and ``kept``. The noise
    depends on id and seed only. Null and empty texts weigh 0; repeated rows that
    tie at the border are kept or left together.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    wanted = target_ids.select(F.col("doc_id").alias("target_id")).distinct()
    counts = (docs.join(wanted, docs["doc_id"] == wanted["target_id"], "left")
              .select("text", F.col("target_id").isNotNull().alias("wanted"))
              .mapInPandas(_counts, "bucket long, corpus double, target double")
              .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).collect())
    corpus, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for r in counts:
        corpus[r.bucket] += r.corpus
        target[r.bucket] += r.target
    ratio = np.log(target / target.sum()) - np.log(corpus / corpus.sum())

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            at, buckets = _features(frame["text"])
            weight = np.bincount(at, ratio[buckets], len(frame))
            noise = mix(frame["id_hash"].to_numpy().view(U64) + U64(seed))
            key = weight - np.log(-np.log((noise >> U64(11)).astype(float) / 2**53 + 2**-54))
            bits = key.view(np.int64)
            order = np.where(bits < 0, ~bits.view(U64), bits.view(U64) | U64(1 << 63))  # sorts as the numbers do
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "log_weight": weight, "sampling_key": key,
                "key": [f"{a:016x}{b:016x}" for a, b in zip(order.tolist(), noise.tolist())]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = stored(docs.withColumn("id_hash", F.xxhash64("doc_id")).mapInPandas(
        weigh, f"doc_id {id_type}, log_weight double, sampling_key double, key string"), "weights")
    n = weighed.count()
    left = n - round(n * share)
    border = find_splitters(weighed.select("key", F.lit(1).alias("weight")), [left], 0)[0] if 0 < left < n else ""
    return weighed.select("doc_id", "log_weight", "sampling_key", ((F.col("key") >= border) & F.lit(left < n)).alias("kept"))


def resample_good(docs: DataFrame, labels: DataFrame, seed: int = 3) -> DataFrame:
    """Draw documents that resemble those that ``labels`` (``doc_id``, ``quality``) calls good.

    As large a share is kept as is good among the labelled ones. Without labels
    all documents are kept.
    """
    marked = labels.filter("quality in (0, 1)")
    good, n = marked.agg(F.sum("quality"), F.count("*")).first()
    return resample(docs, marked.filter("quality = 1"), good / n if n else 1.0, seed)
