"""Ranked word search for many queries at once.

Queries share words: instructions, names, frequent words. Words that the same
queries hold form one part. Pairs of parts that several queries hold are joined
into larger ones, again and again, which gives a graph of shared sums. For every
block of documents the score of each part is then computed once, and the queries
add up what they share instead of their single words.

Documents are read once for each block of queries. What is kept of them is narrow:
which query words they hold and how often.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, combinations, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.llm.leaders import Leaders
from moodlens.llm.storage import stored
from moodlens.llm.words import U64, Words, slices
from moodlens.operators.topk import top_k_per_group

#: Words are runs of digits, letters and characters beyond ASCII, A-Z in lower case.
BREAKS = ~np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Parts that are neighbours in a query's list are looked at for pairs, so that long queries take linear time.
_NEIGHBOURS = 64
_NO_ID = np.iinfo(np.int64).max


class SharedSums:
    """How to add up query scores from parts that queries share.

    ``part_of`` gives the part of each word. ``steps`` are rounds of additions:
    each makes new parts from two earlier ones. ``rest`` lists the parts whose
    sum is a query's score.
    """

    def __init__(self, queries: list[np.ndarray], n_words: int) -> None:
        holders = defaultdict(list)
        for q, words in enumerate(queries):
            for word in words.tolist():
                holders[word].append(q)
        parts: dict[tuple, int] = {}
        self.part_of = np.zeros(n_words, np.int64)
        for word, held in holders.items():
            self.part_of[word] = parts.setdefault(tuple(held), len(parts))
        lists = [np.unique(self.part_of[words]).tolist() for words in queries]
        self.n_words_parts = self.n_parts = len(parts)
        self.steps: list[tuple[np.ndarray, np.ndarray]] = []
        while pairs := self._shared_pairs(lists):
            new = {pair: self.n_parts + k for k, pair in enumerate(pairs)}
            partner = {a: (b, new[a, b]) for a, b in pairs}
            for q, held in enumerate(lists):
                have = set(held)
                for a in held:
                    b, joined = partner.get(a, (None, None))
                    if b in have:
                        have -= {a, b}
                        have.add(joined)
                lists[q] = sorted(have)
            self.steps.append(tuple(np.array(side) for side in zip(*pairs)))
            self.n_parts += len(pairs)
        self.rest = [np.array(held, np.int64) for held in lists]

    @staticmethod
    def _shared_pairs(lists: list[list[int]]) -> list[tuple[int, int]]:
        """Pairs of parts that two or more queries hold, the most frequent first, each part in one pair."""
        counts = Counter(pair for held in lists for near in batched(held, _NEIGHBOURS) for pair in combinations(near, 2))
        taken: set[int] = set()
        pairs = []
        for pair, n in counts.most_common():
            if n > 1 and taken.isdisjoint(pair):
                taken.update(pair)
                pairs.append(pair)
        return pairs

    def scores(self, word: np.ndarray, doc: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
        """Queries x documents, from the ``value`` that each ``word`` adds in each ``doc``."""
        sums = np.zeros((self.n_parts, n_docs), np.int64)
        np.add.at(sums, (self.part_of[word], doc), value)
        at = self.n_words_parts
        for left, right in self.steps:
            sums[at:at + len(left)] = sums[left] + sums[right]
            at += len(left)
        return np.stack([sums[parts].sum(axis=0) for parts in self.rest])


def _query_words(rows: Iterable[tuple]) -> tuple[list, np.ndarray, list[np.ndarray]]:
    """Query ids, the hashes of all their words in order, and each query's words as places there."""
    rows = list(rows)
    words = Words([text for _, text in rows], lower=True, breaks=BREAKS)
    vocabulary, at = np.unique(words.hash, return_inverse=True)
    cuts = np.searchsorted(words.doc, np.arange(1, len(rows)))
    return [query for query, _ in rows], vocabulary, [np.unique(part) for part in np.split(at, cuts)]


def _occurrences(vocabulary: np.ndarray):
    """Which words of ``vocabulary`` each document holds, and how often; documents without any word are left out."""
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            words = Words(frame["text"], lower=True, breaks=BREAKS)
            at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
            known = vocabulary[at] == words.hash
            pair, times = np.unique(words.doc[known] * len(vocabulary) + at[known], return_counts=True)
            doc, word = np.divmod(pair, len(vocabulary))
            cuts = np.searchsorted(doc, np.arange(1, words.n_docs))
            out = pd.DataFrame({
                "doc_id": frame["doc_id"].to_numpy(), "n": words.count,
                "words": [part.astype(np.int32).tobytes() for part in np.split(word, cuts)],
                "times": [part.astype(np.int32).tobytes() for part in np.split(times, cuts)]})
            yield out[out["n"] > 0]
    return find


def _unpacked(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.int32).astype(np.int64)


def _word_counts(n_words: int):
    """In how many documents of a task each word occurs."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(n_words, np.int64)
        for frame in frames:
            held += np.bincount(_unpacked(frame["words"]), minlength=n_words)
        yield pd.DataFrame({"word": np.flatnonzero(held), "documents": held[held > 0]})
    return count


def _ranked(sums: SharedSums, weight: np.ndarray, n_docs: int, n_all: int, queries: list, k: int):
    """The best ``k`` documents of a task for each query."""
    rows = max(1, (4 << 20) // (sums.n_parts + len(queries)))
    names = np.empty(len(queries), object)
    names[:] = queries

    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Leaders(len(queries), k)
        for frame in frames:
            for start in range(0, len(frame), rows):
                part = frame.iloc[start:start + rows]
                word, times = _unpacked(part["words"]), _unpacked(part["times"])
                doc = np.repeat(np.arange(len(part)), part["words"].str.len().to_numpy(np.int64) // 4)
                length = 100 - 50 + (50 * part["n"].to_numpy(np.int64) * n_docs) // n_all
                value = weight[word] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
                scores = sums.scores(word, doc, value, len(part))
                query, at = np.nonzero((scores > 0) & (scores >= best.bound[:, None]))
                best.offer(query, scores[query, at], part["doc_id"].to_numpy()[at])
        query, score, doc = best.best()
        yield pd.DataFrame({"number": query, "item_id": names[query], "doc_id": doc, "score": score})
    return rank


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text", block: int = 500) -> DataFrame:
    """The ``k`` documents that match each query best.

    Returns ``item_id`` (the query), ``rank`` from 1, ``doc_id`` (a whole number)
    and ``score``. A query's score for a document sums over its different words:
    rare words weigh more, repeats within a document count less and less, and so do words of
    long documents. Only scores above 0 are returned; equal ones are in order of
    ``doc_id``, rows without an id last.

    Queries without words find nothing; rows of one query id are read as one
    query. Null texts hold no words, repeated documents are ranked one by one,
    and texts of any length are read whole. ``block`` queries are answered at a
    time, and only they pass through the driver.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("query"), F.coalesce(F.col(query_text_col), F.lit("")).alias("text")).orderBy("query")
    schema = f"number long, item_id {asked.schema['query'].dataType.simpleString()}, doc_id long, score long"
    results = spark.createDataFrame([], schema.replace("number long", "rank int"))
    whole = ((query, " ".join(r["text"] for r in rows)) for query, rows in groupby(asked.toLocalIterator(), lambda r: r["query"]))
    for rows in batched(whole, block):
        names, vocabulary, words = _query_words(rows)
        if not len(vocabulary):
            continue
        found = stored(docs.mapInPandas(_occurrences(vocabulary.astype(U64)), "doc_id long, n long, words binary, times binary"),
                       "query-words")
        n_docs, n_all = found.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        held = np.zeros(len(vocabulary), np.int64)
        for r in found.select("words").mapInPandas(_word_counts(len(vocabulary)), "word long, documents long").groupBy("word").sum(
                "documents").collect():
            held[r[0]] = r[1]
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()])
        sums = SharedSums(words, len(vocabulary))
        best = found.mapInPandas(_ranked(sums, weight, n_docs, n_all, names, k), schema)
        best = top_k_per_group(best, ["number"], [F.desc("score"), F.asc("doc_id")], k).select(
            "rank", "item_id", "doc_id", "score")
        results = results.union(stored(best, "search-results"))
    return results.select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
