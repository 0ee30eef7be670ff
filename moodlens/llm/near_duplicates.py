"""Groups of near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct five-word shingles. One hash of each
shingle serves all bins of the signature: the top bits pick the bin, the
smallest hash in a bin is its value, and an empty bin borrows from the first full
one in a random order of its own (optimal densification). Four bins make a band.
Sets that agree on a band share a bucket, where all are first compared with one
centre only, so that a bucket gives no more pairs than it has members. The centre
is the member that shares most buckets with others: among edited copies that is
the text they were made from, or the copy nearest to it, to which many are similar
that are not to each other. Sets in buckets that still hold several groups are
then joined exactly: sets that are similar enough share one of their rarest
shingles. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.components import components
from moodlens.llm.storage import stored
from moodlens.llm.words import U64, Words, mix, slices

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_BINS = 40, 4
BINS = 256
_BIN_SHIFT = U64(56)
_BIN_START = np.arange(BINS, dtype=U64) << _BIN_SHIFT
#: for each bin the places of all bins in the random order in which it borrows from them
_PLACES = mix(np.arange(BINS * BINS, dtype=U64) + U64(1)).reshape(BINS, BINS).argsort(axis=1).astype(np.uint8)
_BAND = mix(np.arange(BANDS, dtype=U64) + U64(7))
#: one centre compares all members of a bucket of two
COMPARED_WHOLE = 2
#: sets are compared by classes of size; within a class sizes differ by less than this factor
_SIZE_STEP = 1.05


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts, lower=True)
    first, grams = words.grams(SHINGLE_WORDS)
    at = np.searchsorted(words.doc[first], np.arange(words.n_docs + 1))
    starts = np.concatenate(([0], np.cumsum(words.count)))
    for d in range(words.n_docs):
        if 0 < words.count[d] < SHINGLE_WORDS:
            own = words.hash[starts[d]:starts[d + 1]]
            yield mix(np.array([sum(int(h) * 3 ** k for k, h in enumerate(own, 1)) + len(own) & (1 << 64) - 1], U64))
        else:
            yield np.unique(grams[at[d]:at[d + 1]])


def set_key(shingles: np.ndarray) -> bytes:
    """16 bytes that tell different sets apart."""
    with np.errstate(over="ignore"):
        return shingles.sum(dtype=U64).tobytes() + mix(shingles).sum(dtype=U64).tobytes()


def bands(shingles: np.ndarray) -> np.ndarray:
    """The bucket of a set in each band."""
    at = np.searchsorted(shingles, _BIN_START)
    value = shingles[np.minimum(at, len(shingles) - 1)]
    empty = (at == len(shingles)) | (value >> _BIN_SHIFT != np.arange(BINS, dtype=U64))
    full = np.flatnonzero(~empty)
    value[empty] = value[full[_PLACES[np.ix_(empty, ~empty)].argmin(axis=1)]]
    rows = mix(value[:BANDS * BAND_BINS].reshape(BANDS, BAND_BINS))
    out = _BAND.copy()
    for k in range(BAND_BINS):
        out = mix(out ^ rows[:, k])
    return out.view(np.int64)


def _describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in slices(frames, "text"):
        sets = list(shingle_sets(frame["text"]))
        yield pd.DataFrame({
            "doc_id": frame["doc_id"], "n_shingles": [len(s) for s in sets],
            "set_key": [set_key(s) for s in sets],
            "bands": [bands(s) if len(s) else None for s in sets],
        })


def _sets_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in slices(frames, "text"):
        found = [s.tobytes() if set_key(s) == key else None
                 for s, key in zip(shingle_sets(frame["text"]), frame["set_key"])]
        out = pd.DataFrame({"node": frame["node"], "shingles": found})
        yield out[out["shingles"].notna()]


def _confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        linked = []
        for x, y in zip(frame["of_a"], frame["of_b"]):
            x, y = np.frombuffer(x, U64), np.frombuffer(y, U64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both))
        yield frame.loc[linked, ["a", "b"]]


def _members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each shingle of each set."""
    for frame in slices(frames, "shingles"):
        size = frame["shingles"].str.len().to_numpy(np.int64) // 8
        yield pd.DataFrame({
            "node": np.repeat(frame["node"].to_numpy(), size), "component": np.repeat(frame["component"].to_numpy(), size),
            "size": np.repeat(size, size), "shingle": np.frombuffer(b"".join(frame["shingles"]), np.int64)})


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """The buckets of each node that hold others too, and how many ``members`` they have."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    several = buckets.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    return stored(buckets.join(several, "bucket").select("node", "bucket", "members"), "shared-buckets")


def _stars(buckets: DataFrame) -> DataFrame:
    """Pairs of each member of a bucket with the bucket's centre."""
    met = buckets.groupBy("node").agg(F.sum("members").alias("met"))
    placed = buckets.select("node", "bucket").join(met, "node")
    centres = placed.groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("centre")).select("bucket", "centre.node")
    return (placed.select("bucket", F.col("node").alias("member")).join(centres, "bucket").filter("node != member")
            .select(F.least("node", "member").alias("a"), F.greatest("node", "member").alias("b")).distinct())


def _across(named: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of nodes in different components (``node``, ``component``) that can be similar enough.

    Shingles are put in one order for all sets: first those that only one
    component has, then from rare to frequent. The sizes of two sets tell how many
    shingles they must share to be similar enough, and so how early in this order the first
    shared one must come in both. Texts made from one template differ early and
    agree late, so they do not meet here unless they are close. What follows the
    last one found bounds how many more they can share.
    """
    members = sets.join(named, "node").mapInPandas(_members, "node long, component long, size long, shingle long")
    across = (members.groupBy("shingle")
              .agg(F.count("*").alias("times"), F.min("component").alias("lo"), F.max("component").alias("hi"))
              .filter("lo < hi").select("shingle", "times"))
    known = (members.join(across, "shingle").groupBy("node", "component", "size")
             .agg(F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("known"))
             .withColumn("own", F.col("size") - F.size("known")))
    # Sets of the sizes x and y must share p / (100 + p) of x + y.
    early = lambda size, place, other: (100 + SIMILAR_PERCENT) * (size - place) >= SIMILAR_PERCENT * (size + other)
    step = lambda size: F.floor(F.log(size) / F.log(F.lit(_SIZE_STEP)))
    size, place = F.col("size"), F.col("place")
    least = F.ceil(size * SIMILAR_PERCENT / 100)
    firsts = stored(
        known.select("node", "component", "size", F.posexplode("known"), "own")
        .select("node", "component", "size", (F.col("own") + F.col("pos")).alias("place"), "col.shingle")
        .filter(early(size, place, least)), "first-shingles")
    side = lambda rows, end: rows.select("shingle", "step", F.col("node").alias(end), *(
        F.col(c).alias(f"{c}_{end}") for c in ("component", "size", "place")))
    smaller = side(firsts.filter(early(size, place, size)).withColumn("step", step(size)), "a")
    # A class's smallest size, rounded down, is the least that the larger set can meet there.
    classes = F.filter(F.sequence(step(least), step(size)), lambda s: early(size, place, 0.999 * F.pow(F.lit(_SIZE_STEP), s)))
    larger = side(firsts.withColumn("step", F.explode(classes)), "b")
    most = F.col("found") + F.least(F.col("size_a") - F.col("last_a"), F.col("size_b") - F.col("last_b")) - 1
    return (smaller.join(larger, ["shingle", "step"])
            .filter("component_a != component_b and (size_a < size_b or size_a = size_b and a < b)")
            .filter(f"100 * size_a >= {SIMILAR_PERCENT} * size_b")
            .filter(early(F.col("size_a"), F.col("place_a"), F.col("size_b")) & early(F.col("size_b"), F.col("place_b"), F.col("size_a")))
            .groupBy("a", "b", "size_a", "size_b")
            .agg(F.count("*").alias("found"), F.max("place_a").alias("last_a"), F.max("place_b").alias("last_b"))
            .filter(100 * most >= SIMILAR_PERCENT * (F.col("size_a") + F.col("size_b") - most)).select("a", "b"))


def _sets(docs: DataFrame, nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    """The full shingle sets of all nodes that share a bucket with another."""
    wanted = buckets.select("node").distinct().join(nodes.select("node", "set_key", "first_id"), "node")
    sets = (docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["first_id"])).select("node", "set_key", "text")
            .mapInPandas(_sets_of, "node long, shingles binary")
            .groupBy("node").agg(F.first("shingles").alias("shingles")))
    return stored(sets, "shingle-sets")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs whose full shingle sets are similar enough."""
    links = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
            .mapInPandas(_confirm, "a long, b long"))
    return stored(links, "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are at least 75 % alike, directly or in chains.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    group) and ``kept`` (whether this is that document). A text of one to four
    words is one shingle; null texts and texts without words are alone in their
    group. Equal sets are one node, however often they occur. Rows that share
    the smallest id of a group are all kept. A row without an id takes its group's
    name, and is kept where no row of the group has one.

    Sets of similarity 0.75 share a bucket with a probability above 0.9999. All
    similar sets that share one end up in one group.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    prints = stored(docs.mapInPandas(
        _describe, f"doc_id {id_type}, n_shingles long, set_key binary, bands array<long>"), "signatures")
    first = prints.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    nodes = stored(first.withColumn("node", F.monotonically_increasing_id()), "nodes")
    buckets = _shared_buckets(nodes)
    sets = _sets(docs, nodes, buckets)
    links = _linked(_stars(buckets), sets)
    names = components(links)
    named = buckets.join(names, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (named.filter(F.col("members") > COMPARED_WHOLE).groupBy("bucket")
             .agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo < hi").select("bucket"))
    left = stored(named.join(mixed, "bucket").select("node", "component").distinct(), "in-mixed-buckets")
    if not left.isEmpty():
        new = _linked(_across(left, sets), sets)
        if not new.isEmpty():
            names = components(links.union(new))
    named = nodes.select("set_key", "node", "first_id").join(names, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "component").select("set_key", "component_id", F.lit(True).alias("grouped"))
    name = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return (prints.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", name.alias("component_id"),
                    F.coalesce(F.col("doc_id") == name, name.isNull()).alias("kept")))
