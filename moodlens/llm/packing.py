"""Packing tokenized documents into few sequences of fixed size.

How documents fill sequences depends on their lengths alone, so a plan is made
from the count of each length: a table that no corpus makes larger. Long pieces
are split into groups of equal cardinality and rounded up to the longest of
their group (linear grouping). The few sizes left are combined into
configurations that fill a sequence as far as possible, each used as often as
its pieces last. The pieces' own lengths are then put in place of the rounded
ones, and short pieces go where they fit best.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.encoding import SEPARATORS, WORD_PIECES, WordCache, ids_of_words, load_tokenizer
from moodlens.llm.slots import number_within
from moodlens.llm.words import slices
from moodlens.session import work_root

#: Pieces longer than this share of a sequence are grouped, the rest fill gaps.
LONG_SHARE = 1 / 8
GROUPS = 500
#: Letters from here on may have another lower case in a tokenizer.
BEYOND_LATIN = re.compile("[İ-\U0010ffff]")


def _group(counts: dict[int, int], shortest: int, groups: int) -> list[list[list[int]]]:
    """Long lengths in groups of near-equal cardinality: [[length, first rank, count], ...], longest first."""
    rest = [[size, 0, n] for size, n in sorted(counts.items(), reverse=True) if size > shortest]
    share = max(1, -(-sum(n for *_, n in rest) // groups))
    out: list[list[list[int]]] = []
    room = 0
    for size, rank, n in rest:
        if n >= share or not room:  # a frequent length is a group of its own
            out.append([])
            room = share
        out[-1].append([size, rank, n])
        room = max(0, room - n)
    return out


def _fullest(sizes: list[int], left: list[int], room: int) -> list[int]:
    """How many of each size to take so that they fill ``room`` best (subset sums as bits)."""
    reach, steps = 1, []
    within = (1 << room + 1) - 1
    for k, size in enumerate(sizes):
        for _ in range(min(left[k], room // size)):
            more = (reach | reach << size) & within
            if more == reach:
                break
            steps.append((k, reach))
            reach = more
            if reach >> room & 1:
                break
        if reach >> room & 1:
            break
    total, taken = reach.bit_length() - 1, [0] * len(sizes)
    for k, before in reversed(steps):
        if not before >> total & 1:
            taken[k] += 1
            total -= sizes[k]
    return taken


class Plan:
    """Where the pieces of each length go.

    Pieces of one length are numbered from 0. A row of ``runs`` (length, first
    number, count, sequence, offset, per sequence) puts a range of them side by
    side into consecutive sequences.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int = GROUPS) -> None:
        self.capacity, self.n_sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        self.room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, count)
        self.rooms: list[int] = []
        short = int(capacity * LONG_SHARE)
        self._place_long(_group(counts, short, groups))
        for size in sorted((s for s in counts if s <= short), reverse=True):
            self._place_short(size, counts[size])

    def _free(self, room: int, first: int, n: int) -> None:
        if room and n:
            if room not in self.room:
                self.room[room] = []
                insort(self.rooms, room)
            self.room[room].append((first, n))

    def _place_long(self, groups: list[list[list[int]]]) -> None:
        sizes = [g[0][0] for g in groups]
        left = [sum(n for *_, n in g) for g in groups]
        for k in range(len(groups)):
            while left[k]:
                left[k] -= 1
                taken = [0] * (k + 1) + _fullest(sizes[k + 1:], left[k + 1:], self.capacity - sizes[k])
                own = _fullest(sizes[k:], left[k:], self.capacity - sizes[k]) if left[k] else None
                if own and sum(a * b for a, b in zip(own, sizes[k:])) >= sum(a * b for a, b in zip(taken, sizes)):
                    taken = [0] * k + own
                left[k] += 1
                taken[k] += 1
                times = min(left[i] // t for i, t in enumerate(taken) if t)
                slots = [i for i, t in enumerate(taken) for _ in range(t)]
                for i in slots:
                    left[i] -= times
                self._substitute([groups[i] for i in slots], times)

    def _substitute(self, slots: list[list[list[int]]], times: int) -> None:
        """Fill ``times`` sequences with actual pieces, one from the group of each slot."""
        taken = []
        for group in slots:
            need, own = times, []
            while need:
                size, rank, n = group[0]
                use = min(n, need)
                own.append((size, rank, use))
                group[0] = [size, rank + use, n - use]
                if use == n:
                    group.pop(0)
                need -= use
            taken.append(own)
        ends = sorted({int(e) for own in taken for e in np.cumsum([n for *_, n in own])})
        begin = 0
        places = [(0, 0)] * len(taken)  # which entry of a slot is next, and how much of it is used
        for end in ends:
            offset = 0
            for s, own in enumerate(taken):
                at, used = places[s]
                size, rank, n = own[at]
                self.runs.append((size, rank + used, end - begin, self.n_sequences + begin, offset, 1))
                used += end - begin
                places[s] = (at + 1, 0) if used == n else (at, used)
                offset += size
            self._free(self.capacity - offset, self.n_sequences + begin, end - begin)
            begin = end
        self.n_sequences += times

    def _place_short(self, size: int, left: int) -> None:
        rank = 0
        while left:
            at = bisect_left(self.rooms, size)
            if at == len(self.rooms):
                new = -(-left // (self.capacity // size))
                self._free(self.capacity, self.n_sequences, new)
                self.n_sequences += new
                continue
            room = self.rooms[at]
            first, n = self.room[room].pop()
            if not self.room[room]:
                del self.room[room], self.rooms[at]
            each = min(room // size, left)
            use = min(n, left // each)
            self.runs.append((size, rank, use * each, first, self.capacity - room, each))
            self._free(room - each * size, first, use)
            self._free(room, first + use, n - use)
            rank += use * each
            left -= use * each

    def table(self) -> np.ndarray:
        return np.array(sorted(self.runs), np.int64).reshape(-1, 6)


@cache
def _encoder(path: str):
    """Makes the ids of a text, as little-endian 32-bit numbers."""
    tokenizer = load_tokenizer(path)
    known = WordCache(WORD_PIECES, partial(ids_of_words, tokenizer), b"".join)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def whole(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        # Lower case gives the same ids, and fewer different words. Cutting at
        # white space and signs is safe unless a sign melts into the letter before it.
        cut = [None if SEPARATORS.search(t) or any(s in t for s in special) or not is_normalized("NFC", t)
               or "İ" in t else (t if not t.isascii() and BEYOND_LATIN.search(t) else t.lower()).split() for t in texts]
        known.learn(chain.from_iterable(filter(None, cut)))
        return [whole(t) if words is None else b"".join(map(known.__getitem__, words))
                for t, words in zip(texts, cut)]

    return encode


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """(``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``) of each document's pieces."""
    end = array("I", [end_id]).tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            rows = []
            for doc, ids in zip(frame["doc_id"], _encoder(tokenizer)(frame["text"].fillna("").tolist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    A document is the tokenizer's ids of its whole text and a closing id 0;
    longer ones are cut into pieces. ``tokenizer`` is a file's path, or its name
    in the folder that TOKENIZER_DIR names on every machine; it must drop white
    space and letter case. Returns one row per piece: ``doc_id``,
    ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place in the sequence).
    Null and empty texts are one closing id; repeated rows are packed one by one.
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = tokenized_pieces(docs, tokenizer, capacity).checkpoint()
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = Plan(counts, capacity).table()

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = runs[:, 0] << 44 | runs[:, 1]
        for frame in frames:
            if len(frame):
                length, number = frame["length"].to_numpy(), frame["number"].to_numpy()
                at = runs[np.searchsorted(key, length << 44 | number, "right") - 1]
                inside = number - at[:, 1]
                yield frame.drop(columns="number").assign(
                    sequence_id=at[:, 3] + inside // at[:, 5],
                    offset=at[:, 4] + inside % at[:, 5] * at[:, 0])

    numbered = number_within(pieces, "length", ["doc_id", "piece"], "number", n_slices=256).select(
        *pieces.columns, F.col("number").cast("long"))
    return numbered.mapInPandas(
        place, ", ".join(f"{c} {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long")
