"""Byte passages of 200 bytes and more that occur more than once in a corpus.

Sorting all suffixes of a large corpus in one place is impossible, so equal
passages are first sent to one shard. Every 200-byte string has a centre: the
32-byte string in it with the smallest hash. At least 84 of the other bytes lie
before the centre or after it; with the centre they are the string's anchor.
Neighbouring strings with one anchor form a piece, which starts where the same text
starts in any other document. A piece whose anchor occurs nowhere else holds
nothing that recurs, so few texts have to be moved, however large the corpus.
Pieces whose whole text recurs are settled by counting. The others, where they
share an anchor, go to the anchor's shard, where a suffix array refined by
doubling (Larsson-Sadakane) finds the 200-byte strings they have in common. The
strings of an anchor with more text than a shard holds are dealt out by their own
hashes instead and counted, so that no task has to hold them all. Where counting
settles equality, two independent 64-bit hashes must agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.storage import stored
from moodlens.llm.words import U64, mix, run_hashes, slices

PASSAGE = 200
CENTRE = 32
SIDE = (PASSAGE - CENTRE) // 2
SHARD_BYTES = 1 << 20


def pieces(data: np.ndarray, text_start: np.ndarray) -> pd.DataFrame:
    """The pieces of texts laid end to end: ``text``, ``start``, ``n`` strings, ``anchor``, ``content``."""
    grams = len(data) - CENTRE + 1
    if len(data) < PASSAGE:
        return pd.DataFrame({"text": [], "start": [], "n": [], "anchor": [], "content": []}, dtype=np.int64)
    at = np.arange(grams)
    hashes = run_hashes(data, at, at + CENTRE)
    bits = U64(int(grams).bit_length())
    low = hashes >> bits << bits | at.astype(U64)  # the leftmost of equal hashes is the smallest
    width, reach = PASSAGE - CENTRE + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    rest = width - reach
    low = np.minimum(low[:len(low) - rest], low[rest:]) if rest else low
    starts = np.arange(len(low))
    text = np.searchsorted(text_start, starts, "right") - 1
    inside = starts + PASSAGE <= text_start[text + 1]
    starts, text = starts[inside], text[inside]
    centre = (low[inside] & (U64(1) << bits) - U64(1)).astype(np.int64)
    anchor = np.where(centre - starts >= SIDE, centre - SIDE, centre)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(centre) != 0) | (np.diff(anchor) != 0) | (np.diff(text) != 0)
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(starts)))
    begin, anchor = starts[first], anchor[first]
    return pd.DataFrame({
        "text": text[first], "start": begin - text_start[text[first]], "n": n,
        "anchor": run_hashes(data, anchor, anchor + SIDE + CENTRE).view(np.int64),
        "content": run_hashes(data, begin, begin + n - 1 + PASSAGE).view(np.int64)})


def _bytes_of(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    raw = frame["raw"].tolist()
    return (np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(r) for r in raw]))).astype(np.int64))


def _pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in slices(frames, "raw"):
        found = pieces(*_bytes_of(frame))
        yield found.assign(row=frame["row"].to_numpy()[found.pop("text").to_numpy(np.int64)])


def _starts(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of pieces end to end, and for each 200-byte string its place there, its piece and its place in the text."""
    data, begin = _bytes_of(frame)
    n = np.diff(begin) - PASSAGE + 1
    piece = np.repeat(np.arange(len(frame)), n)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return data, inside + begin[piece], piece, inside + frame["start"].to_numpy()[piece]


def _cut(frames: Iterator[pd.DataFrame], large: bool = False) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [(row, p["anchor"], p["start"], p["single"], raw[p["start"]:p["start"] + p["n"] - 1 + PASSAGE])
                for row, raw, wanted in zip(frame["row"], frame["raw"], frame["wanted"]) for p in wanted if p["large"] == large]
        yield pd.DataFrame(rows, columns=["row", "anchor", "start", "single", "raw"])


def _strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All 200-byte strings of the pieces whose anchors have more text than a shard holds."""
    for frame in _cut(frames, large=True):
        for part in slices([frame], "raw"):
            data, at, piece, start = _starts(part)
            yield pd.DataFrame({"row": part["row"].to_numpy()[piece], "start": start,
                                "single": part["single"].to_numpy(bool)[piece],
                                "hash": run_hashes(data, at, at + PASSAGE).view(np.int64),
                                "check": run_hashes(~data, at, at + PASSAGE).view(np.int64)})


def prefix_ranks(data: np.ndarray, depth: int = 128) -> np.ndarray:
    """Ranks of all suffixes by their first ``depth`` bytes; equal prefixes share a rank.

    Suffixes are sorted by eight bytes, then groups that are still tied are
    sorted again by the rank of the suffix as far on as the order reaches.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(U64)
    key = np.zeros(n, U64)
    for k in range(8):
        key = key << U64(8) | padded[k:n + k]
    order = np.argsort(key, kind="stable")
    sorted_key, reach = key[order], 8
    rank = np.zeros(n + depth, np.int64)
    while True:
        new = np.append(True, sorted_key[1:] != sorted_key[:-1])
        if reach == 8:
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            rank[order] = first + 1
        else:  # ranks count on from the group's own first place
            group = sorted_key >> U64(32)
            group_start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            base = np.repeat(group_start, np.diff(np.append(group_start, len(order))))
            rank[order] = group.astype(np.int64) + np.flatnonzero(new)[np.cumsum(new) - 1] - base
        if reach >= depth:
            return rank
        tied = ~(new & np.append(new[1:], True))
        order = order[tied]
        if not len(order):
            return rank
        key = rank[order].astype(U64) << U64(32) | rank[order + reach].astype(U64)
        by_key = np.argsort(key, kind="stable")
        order, sorted_key = order[by_key], key[by_key]
        reach *= 2


def _recurring(frame: pd.DataFrame) -> pd.DataFrame:
    """Spans of the 200-byte strings that recur in a shard's pieces."""
    data, at, piece, start = _starts(frame)
    rank = prefix_ranks(data)
    both = rank[at].astype(U64) << U64(32) | rank[at + PASSAGE - 128].astype(U64)
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again &= frame["single"].to_numpy(bool)[piece]
    return _runs(pd.DataFrame({"row": frame["row"].to_numpy()[piece[again]], "start": start[again]}))


def _runs(found: pd.DataFrame) -> pd.DataFrame:
    """Consecutive strings as spans of bytes: ``row``, ``begin``, ``end``."""
    found = found.sort_values(["row", "start"])
    row, start = found["row"].to_numpy(), found["start"].to_numpy()
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] > start[:-1] + 1))[:len(row)])
    last = np.append(first[1:], len(row))[:len(first)] - 1
    return pd.DataFrame({"row": row[first], "begin": start[first], "end": start[last] + PASSAGE})


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield _runs(frame)


def _common(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans that recur among pieces sorted by anchor, one shard after the other."""
    held: list[pd.DataFrame] = []
    size, last = 0, None
    for frame in frames:
        for anchor, group in frame.groupby("anchor", sort=False):
            if anchor != last and size > SHARD_BYTES:
                yield _recurring(pd.concat(held))
                held, size = [], 0
            last = anchor
            held.append(group)
            size += int(group["raw"].str.len().sum())
    if held:
        yield _recurring(pd.concat(held))


def _without(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for doc, raw, spans in zip(frame["doc_id"], frame["raw"], frame["spans"]):
            kept, at, removed, runs = hashlib.sha256(), 0, 0, 0
            for begin, end in sorted((s["begin"], s["end"]) for s in spans) if spans is not None else ():
                if begin > at or not runs:
                    kept.update(raw[at:begin])
                    runs += 1
                    at = begin
                removed += max(0, end - at)
                at = max(at, end)
            kept.update(raw[at:])
            out.append((doc, len(raw), removed, runs, kept.hexdigest()))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a 200-byte string which also starts elsewhere.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept_sha256`` of what is left. Strings never cross
    documents; both occurrences are removed, also within one document. Null texts
    count as empty, and repeated rows remove each other where they are long enough.
    """
    raw = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    docs = docs.select(F.col(id_col).alias("doc_id"), raw.alias("raw"), F.xxhash64(id_col, raw).alias("row"))
    long = docs.filter(F.length("raw") >= PASSAGE).select("row", "raw")
    found = stored(long.mapInPandas(_pieces, "row long, start long, n long, anchor long, content long"), "pieces")
    shared = found.groupBy("anchor").count().filter("count > 1").select("anchor")
    found = stored(found.join(shared, "anchor"), "pieces-with-shared-anchors")
    kinds = stored(found.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.first("row").alias("row"), F.first("start").alias("start"),
        F.first("n").alias("n")), "piece-kinds")
    repeated = found.join(kinds.filter("times > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "row", F.col("start").alias("begin"), (F.col("start") + F.col("n") - 1 + PASSAGE).alias("end"))
    several = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum(F.col("n") + PASSAGE - 1).alias("bytes"))
               .filter("kinds > 1").select("anchor", (F.col("bytes") > SHARD_BYTES).alias("large")))
    wanted = (kinds.join(several, "anchor").groupBy("row").agg(F.collect_set(F.struct(
        "anchor", "start", "n", "large", (F.col("times") == 1).alias("single"))).alias("wanted")))
    # Both joins below take the same columns of `docs`, so Spark moves the texts once.
    partial = (docs.join(wanted, "row").select("doc_id", "raw", "row", "wanted")
               .mapInPandas(_cut, "row long, anchor long, start long, single boolean, raw binary")
               .repartition("anchor").sortWithinPartitions("anchor")
               .mapInPandas(_common, "row long, begin long, end long"))
    if not several.filter("large").isEmpty():
        of_large = wanted.filter(F.exists("wanted", lambda p: p["large"]))
        strings = stored(docs.join(of_large, "row").select("raw", "row", "wanted").mapInPandas(
            _strings, "row long, start long, single boolean, hash long, check long"), "strings-of-large-anchors")
        again = strings.groupBy("hash", "check").count().filter("count > 1").select("hash", "check")
        partial = partial.union(strings.filter("single").join(again, ["hash", "check"]).select("row", "start")
                                .repartition("row").mapInPandas(_joined, "row long, begin long, end long"))
    spans = repeated.union(partial).groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(spans, "row", "left").select("doc_id", "raw", "spans").mapInPandas(
        _without, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
