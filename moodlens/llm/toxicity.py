"""Toxicity scores by weak supervision.

Words and word beginnings that are far more frequent in texts marked as toxic
form a lexicon, and each entry is a voter: a text that holds it gets a vote. A
generative label model estimates how often each voter speaks in toxic and in
other texts, and how far voters repeat each other, and gives every training text
a posterior label. A linear classifier learns these labels and scores all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.words import U64, Words, mix, run_hashes, slices
from moodlens.session import work_root

#: Word beginnings of so many bytes are entries too: languages inflect insults.
STEM_BYTES = (4, 5, 6, 7)
_WHOLE = U64(0x5851F42D4C957F2D)
#: Only letters (and all characters beyond ASCII) make words here.
_BREAKS = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def terms(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """(text number, term hash) of each distinct word and word beginning of each text."""
    w = Words(texts, lower=True, breaks=_BREAKS)
    docs, hashes = [w.doc], [w.hash ^ _WHOLE]
    for n in STEM_BYTES:
        long = w.end - w.start >= n
        docs.append(w.doc[long])
        hashes.append(run_hashes(w.data, w.start[long], w.start[long] + n))
    docs, hashes = np.concatenate(docs), np.concatenate(hashes)
    _, first = np.unique(hashes ^ mix(docs.astype(U64)), return_index=True)
    return docs[first], hashes[first]


def _votes(texts: pd.Series, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, lexicon entry) of each vote; ``lexicon`` is sorted."""
    docs, hashes = terms(texts)
    at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
    hit = lexicon[at] == hashes
    return docs[hit], at[hit]


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability that each text is toxic, given its ``votes`` (texts x voters, 0 or 1).

    Expectation maximisation from ``labels``, which stay a voter that errs in one
    of fifty texts. A voter that says nothing abstains. Voters that agree beyond
    what the label explains share their weight among them.
    """
    q = labels.astype(float)
    for _ in range(rounds):
        toxic, other = q.sum() + 2, (1 - q).sum() + 2
        speaks, errs = (q @ votes + 0.5) / toxic, ((1 - q) @ votes + 0.5) / other
        rest = votes - np.outer(q, speaks) - np.outer(1 - q, errs)
        spread = np.sqrt((rest ** 2).sum(0)) + 1e-9
        repeated = ((rest.T @ rest / np.outer(spread, spread)).clip(0) ** 2).sum(0)
        weight = 1 / np.maximum(repeated, 1)
        evidence = votes @ (weight * np.log(speaks / errs)) + (2 * labels - 1) * np.log(49)
        q = 1 / (1 + np.exp(-np.clip(np.log(toxic / other) + evidence, -30, 30)))
    return q


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Logistic regression on labels between 0 and 1 by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        w += np.linalg.solve(curve, x.T @ (y - p) - ridge * w)
    return w


class ToxicityModel:
    """A lexicon with a weight for each entry, and a constant."""

    def __init__(self, lexicon: np.ndarray, weights: np.ndarray, constant: float) -> None:
        self.lexicon, self.weights, self.constant = lexicon, weights, constant

    def score(self, texts: pd.Series) -> np.ndarray:
        total = np.full(len(texts), self.constant)
        if len(self.lexicon):
            docs, at = _votes(texts, self.lexicon)
            total += np.bincount(docs, self.weights[at], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_documents: int = 20_000, voters: int = 600,
                   seed: int = 5) -> ToxicityModel:
    """Learn from about ``most_documents`` of the documents that ``labels`` (``doc_id``, ``toxic``) marks.

    ``docs`` has ``doc_id`` and ``text``. Equal texts count once. Rows without a
    mark are left out; without both marks every text scores the same.
    """
    labels = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    n = labels.count()
    chosen = labels.sample(min(1.0, most_documents / max(n, 1)), seed=seed)
    texts = (docs.join(F.broadcast(chosen), "doc_id").filter("text is not null")
             .groupBy(F.xxhash64("text").alias("text_hash"))
             .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).checkpoint())
    size = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return ToxicityModel(np.zeros(0, U64), np.zeros(0), 5.0 if size.get(1) else -5.0)

    def term_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            at, hashes = terms(frame["text"])
            yield pd.DataFrame({"term": hashes.view(np.int64), "toxic": frame["toxic"].to_numpy()[at]})

    share = size[1] / (size[0] + size[1])
    good, expected = F.col("n") - F.col("bad"), F.col("n") * share
    # how far a term's count among toxic texts is beyond chance, as a likelihood ratio
    surprise = F.col("bad") * F.log(F.col("bad") / expected) + F.when(
        good > 0, good * F.log(good / (F.col("n") - expected))).otherwise(0.0)
    lexicon = (texts.mapInPandas(term_rows, "term long, toxic long").groupBy("term")
               .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
               .filter((F.col("bad") > 2 * expected) & (surprise > math.log(100 * sum(size.values()))))
               .orderBy(surprise.desc(), "term").limit(voters))
    lexicon = np.sort(np.array([r.term for r in lexicon.collect()], np.int64).view(U64))
    if not len(lexicon):
        return ToxicityModel(lexicon, np.zeros(0), float(np.log(share / (1 - share))))

    def vote_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            at, entry = _votes(frame["text"], lexicon)
            given = [[] for _ in range(len(frame))]
            for a, e in zip(at.tolist(), entry.tolist()):
                given[a].append(e)
            yield pd.DataFrame({"toxic": frame["toxic"].to_numpy(), "votes": given})

    rows = texts.mapInPandas(vote_rows, "toxic long, votes array<int>").collect()
    votes = np.zeros((len(rows), len(lexicon)), np.float32)
    for i, r in enumerate(rows):
        votes[i, r.votes] = 1
    labels = posterior_labels(votes, np.array([r.toxic for r in rows]))
    weights = fit_linear(votes, labels)
    return ToxicityModel(lexicon, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``, a score from 0 to 1, to every row; null and empty texts get the lowest evidence."""
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            parts = slices([pd.DataFrame({"text": series})], "text")
            yield pd.Series(np.concatenate([model.score(p["text"]) for p in parts] or [np.zeros(0)]))

    return docs.withColumn(name, F.pandas_udf(score, "double")(F.col(text_col)))


def is_held_out(doc_id: Column) -> Column:
    """Whether a label only serves to test scores: crc32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def with_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = 0.7) -> DataFrame:
    """Score every document, learning from two thirds of ``labels``.

    Labels for which ``is_held_out`` holds are never learned from. Returns ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from ``threshold`` on).
    """
    work_root(docs.sparkSession)
    held_out = is_held_out(F.col("doc_id"))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    model = train_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
