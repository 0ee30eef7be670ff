"""Hard negatives for contrastive training, by exact inner products.

For an anchor vector, rows of the same label are positives. A hard negative has
another label but is nearly as close as a positive. Vectors become whole numbers,
so scores are exact. Several candidates share one product: their components are
shifted to be at least 0 and put into separate bit fields of one wide number, as
many as fit; one multiplication by the anchor's component then serves them all,
and the sums are read back field by field.

Anchors are taken in blocks, each compared with all rows in one job.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.leaders import Leaders
from moodlens.llm.storage import stored
from moodlens.operators.topk import top_k_per_group

SCALE = 256
#: Whole numbers up to so many bits are exact in a double, the type in which products are fastest.
_EXACT_BITS = 53
_CELLS = 1 << 21
_as_int = np.frompyfunc(int, 1, 1)


class PackedProducts:
    """Inner products of a block of anchors with any rows, several rows in one number.

    ``reach`` bounds the components of both sides. Where not even one sum fits
    into a double, Python's unbounded numbers take its place.
    """

    def __init__(self, anchors: np.ndarray, reach: int) -> None:
        dims = max(1, anchors.shape[1])
        self.reach = reach
        self.bits = max(1, (dims * (2 * reach) ** 2).bit_length())
        self.fields = max(1, _EXACT_BITS // self.bits)
        self.wide = self.bits > _EXACT_BITS
        self.anchors = self._shifted(anchors)
        self.base = dims * reach * reach - reach * self.anchors.sum(axis=1)

    def _shifted(self, vectors: np.ndarray) -> np.ndarray:
        return _as_int(vectors) + self.reach if self.wide else vectors + float(self.reach)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Anchors x rows."""
        shifted = self._shifted(rows)
        spare = -len(rows) % self.fields
        if spare:
            shifted = np.concatenate((shifted, np.zeros((spare, rows.shape[1]), shifted.dtype)))
        places = np.array([1 << self.bits * k for k in range(self.fields)], object if self.wide else float)
        packed = np.tensordot(places, shifted.reshape(-1, self.fields, rows.shape[1]), (0, 1))
        sums = self.anchors @ packed.T
        if not self.wide:
            sums = sums.astype(np.int64)
            shift = np.arange(self.fields) * self.bits
            sums = (sums[:, :, None] >> shift & (1 << self.bits) - 1).reshape(len(sums), -1)
        scores = sums[:, :len(rows)] + self.base[:, None] - self.reach * shifted[:len(rows)].sum(axis=1)
        return scores.astype(np.int64)


def _vectors(column: pa.Array, dims: int) -> np.ndarray:
    """Scaled vectors, one a row; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    inside = np.arange(dims) < sizes[:, None]
    out = np.zeros(inside.shape)
    out[inside] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    return out


def _blocks(batches: Iterator[pa.RecordBatch], products: PackedProducts, dims: int):
    """Ids, labels and scores of the rows, as many at a time as memory allows."""
    step = max(products.fields, _CELLS // len(products.anchors))
    for batch in batches:
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            yield (part["vec_id"].to_numpy(), part["label"].to_numpy(), products(_vectors(part["vector"], dims)))


def _entries(leaders: Leaders) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a) for a in leaders.best()], ["place", "score", "entry"])


_ENTRIES = "place long, score long, entry long"


def _positives(products: PackedProducts, dims: int, ids: np.ndarray, labels: np.ndarray, k: int):
    """The best rows of a task with each anchor's own label."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Leaders(len(ids), k)
        for row_ids, row_labels, scores in _blocks(batches, products, dims):
            fits = (labels[:, None] == row_labels) & (ids[:, None] != row_ids) & (scores >= best.bound[:, None])
            anchor, row = np.nonzero(fits)
            best.offer(anchor, scores[anchor, row], row_ids[row])
        yield _entries(best)
    return find


def _negatives(products: PackedProducts, dims: int, labels: np.ndarray, anchor: np.ndarray, low: np.ndarray,
               high: np.ndarray, k: int):
    """The best rows of a task with another label and a score from ``low`` to ``high``, for each pair of anchor and positive."""
    order = np.argsort(anchor, kind="stable")
    place = np.arange(len(anchor)) - np.searchsorted(anchor[order], anchor[order])
    turns = [order[place == turn] for turn in range(place.max() + 1)]  # each anchor once a turn

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Leaders(len(anchor), k)
        for row_ids, row_labels, scores in _blocks(batches, products, dims):
            other = labels[:, None] != row_labels
            for pairs in turns:
                own = scores[anchor[pairs]]
                least = np.maximum(low[pairs], best.bound[pairs])
                pair, row = np.nonzero((own >= least[:, None]) & (own <= high[pairs, None]) & other[anchor[pairs]])
                best.offer(pairs[pair], own[pair, row], row_ids[row])
        yield _entries(best)
    return find


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", block: int = 4096) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that are less close than it.

    A row's score is the inner product of its vector with the anchor's, after each
    component x became floor(256 x). An anchor's ``positives`` are the other rows
    of its label with the highest scores. Their ``negatives`` have scores between
    ``low_percent`` and ``high_percent`` of the positive's. Equal scores are in
    order of id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if id, label or vector is null, or a component is null or not
    finite. Shorter vectors count as ending in zeros. Ids and labels are whole
    numbers. Repeated rows count one by one, except that a row is never a positive
    of its own id. Scores that need more than 64 bits are an error.
    """
    spark = vectors.sparkSession
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).alias("vector"), is_anchor.alias("anchor"))
            .filter("vec_id is not null and label is not null and vector is not null")
            .filter(~F.exists("vector", odd)))
    size = F.array_max(F.transform("vector", lambda x: F.abs(F.floor(x.cast("double") * SCALE).cast("double"))))
    dims, reach = rows.agg(F.max(F.size("vector")), F.max(size)).first()
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    results = spark.createDataFrame([], ", ".join(f"{c} {'int' if c == 'rank' else 'long'}" for c in columns))
    plain = rows.select("vec_id", "label", "vector")
    for anchors in batched(rows.filter("anchor").select("vec_id", "label", "vector").toLocalIterator(), block):
        ids, labels = (np.array([a[k] for a in anchors]) for k in ("vec_id", "label"))
        own = _vectors(pa.array([a["vector"] for a in anchors], pa.list_(pa.float64())), dims)
        products = PackedProducts(own, int(reach or 0))
        best = top_k_per_group(plain.mapInArrow(_positives(products, dims, ids, labels, positives), _ENTRIES),
                               ["place"], [F.desc("score"), F.asc("entry")], positives).collect()
        if not best:
            continue
        anchor, score, positive = (np.array([r[k] for r in best]) for k in ("place", "score", "entry"))
        low, high = -(-low_percent * score // 100), high_percent * score // 100
        found = top_k_per_group(plain.mapInArrow(_negatives(products, dims, labels, anchor, low, high, negatives), _ENTRIES),
                                ["place"], [F.desc("score"), F.asc("entry")], negatives)
        pairs = spark.createDataFrame(
            list(zip(range(len(best)), ids[anchor].tolist(), positive.tolist(), score.tolist())),
            "place long, anchor_id long, positive_id long, positive_score long")
        results = results.union(stored(
            found.withColumnsRenamed({"entry": "negative_id", "score": "negative_score"}).join(pairs, "place").select(columns),
            "hard-negatives"))
    return results
