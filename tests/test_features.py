"""Hashed term frequencies, IDF and TF-IDF against hand-computed values and a
plain-Python MurmurHash3 (x86, 32-bit, seed 42)."""

from __future__ import annotations

import math
import random
import struct

from pyspark.sql import functions as F

from moodlens.operators import features


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = struct.unpack_from("<I", data, i)[0]
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    for j, b in enumerate(data[n:]):
        k |= b << (8 * j)
    if len(data) - n:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(token: str, width: int) -> int:
    return murmur3_32(token.encode("utf-8")) % width


EXPECTED_1000 = {"": 372, "a": 467, "hi": 568, "bad": 956, "good": 168, "happy": 347, "qué": 259}


def posts(spark, texts):
    return spark.createDataFrame(
        [(i, "c", t, "1") for i, t in enumerate(texts)], "row_id bigint, corpus string, text string, label string")


def test_plain_hash_matches_known_buckets():
    assert {t: bucket(t, 1000) for t in EXPECTED_1000} == EXPECTED_1000


def test_buckets_match_murmur3(spark):
    # Lower-case words without punctuation or repeated neighbours pass the
    # cleaner unchanged, so each row holds exactly one token.
    rng = random.Random(7)
    alphabet = "abcxyzéσж0😀"
    words = set(EXPECTED_1000) - {""}
    while len(words) < 400:
        w = [rng.choice(alphabet)]
        for _ in range(rng.randint(0, 12)):
            w.append(rng.choice([c for c in alphabet if c != w[-1]]))
        words.add("".join(w))
    words = sorted(words)
    tf = features.hashed_term_frequency(posts(spark, words), 1000).collect()
    got = {(r.row_id, r.bucket) for r in tf}
    assert got == {(i, bucket(w, 1000)) for i, w in enumerate(words)}


def test_tf_sums_to_token_count_and_empty_token_hashes(spark):
    p = posts(spark, ["good good a", "", "! !", "a   b"])
    tf = features.hashed_term_frequency(p, 1000)
    sums = {r.row_id: r.s for r in tf.groupBy("row_id").agg(F.sum("tf").alias("s")).collect()}
    assert sums == {0: 3.0, 1: 1.0, 3: 3.0}
    assert {(r.bucket, r.tf) for r in tf.filter("row_id = 1").collect()} == {(372, 1.0)}


def test_idf_and_tfidf_example(spark):
    p = posts(spark, ["good good a", "bad a", "a"])
    idf = {r.bucket: (r.df, r.idf) for r in features.idf_weights(p, 1000).collect()}
    assert len(idf) == 1000
    assert idf[168] == (1, math.log(2))
    assert idf[467] == (3, 0.0)
    assert math.isclose(idf[0][1], math.log(4))
    vec = {r.bucket: r.tfidf for r in features.tfidf_vectors(p, 1000).filter("row_id = 0").collect()}
    assert vec.keys() == {168, 467}
    assert math.isclose(vec[168], 2 * math.log(2)) and vec[467] == 0.0


def test_collisions(spark):
    p = posts(spark, ["a b c d e f g h i j k l", "A"])
    rows = {r.width: r for r in features.hash_bucket_collisions(p).collect()}
    toks = list("abcdefghijkl")
    for w in (10, 100, 1000):
        per = {}
        for t in toks:
            per.setdefault(bucket(t, w), []).append(t)
        r = rows[w]
        assert r.n_tokens == 12 and r.n_buckets == len(per)
        assert r.max_per_bucket == max(len(v) for v in per.values())
        assert r.collided == sum(len(v) for v in per.values() if len(v) > 1)
