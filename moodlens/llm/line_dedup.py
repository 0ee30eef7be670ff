"""Lines that many documents repeat: menus, licence lines, share buttons.

An index counts in how many documents each line occurs. It holds runs: tables of
line hashes, sorted by hash, with their counts. Documents come in deliveries.
Each delivery leaves out the lines that the index already knows as common (a merge
anti-join on the hashes) and adds the counts of the others as a run of its own.
When a level has gathered ``fanout`` runs, they are merged into one of the next
level, so a line is rewritten a logarithmic number of times however many
deliveries there are. Only hashes and counts are sorted, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.columns import let
from moodlens.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_EDGES = " \t\n\x0b\f\r"
#: 128 bits tell lines apart, so that chance never makes a rare line common.
_HASH = ["hash", "check"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_EDGES)), _UPPER, _LOWER)


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("hash"), F.xxhash64(F.lit("check"), key).alias("check")]


class LineIndex:
    """In how many documents each line occurs, kept as levels of sorted runs.

    A line is common from ``min_documents`` documents on. Lines with fewer than
    ``min_chars`` characters in their key are not counted.
    """

    def __init__(self, spark: SparkSession, min_documents: int = 10, min_chars: int = 1, fanout: int = 2) -> None:
        self.min_documents, self.min_chars, self.fanout = min_documents, min_chars, fanout
        self._levels: list[list[DataFrame]] = []
        self._common = spark.createDataFrame([], "hash long, check long")

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a delivery of documents (``text``)."""
        keys = F.array_distinct(F.transform(_lines(F.col("text")), line_key))
        # The outer form keeps the optimizer from splitting the texts once more in a filter.
        each = docs.select(F.explode_outer(keys).alias("key")).filter(F.length("key") >= self.min_chars)
        run = each.select(*_hashed(F.col("key"))).groupBy(*_HASH).agg(F.count("*").alias("documents"))
        self._keep(run.join(self._common, _HASH, "left_anti"), 0)

    def _keep(self, run: DataFrame, level: int) -> None:
        """Store a run, and merge its level when that is full."""
        if len(self._levels) == level:
            self._levels.append([])
        runs = self._levels[level]
        runs.append(stored(run.sortWithinPartitions(*_HASH), f"line-run-{level}"))
        if len(runs) == self.fanout:
            self._levels[level] = []
            merged = stored(self._sum(runs), "line-counts")
            found = merged.filter(F.col("documents") >= self.min_documents).select(*_HASH)
            self._common = stored(self._common.union(found), "common-lines")
            self._keep(merged.filter(F.col("documents") < self.min_documents), level + 1)

    @staticmethod
    def _sum(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(*_HASH).agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """The hashes of all common lines (``hash``, ``check``)."""
        runs = [run for level in self._levels for run in level]
        if not runs:
            return self._common
        late = self._sum(runs).filter(F.col("documents") >= self.min_documents).select(*_HASH)
        return stored(self._common.union(late).distinct(), "common-lines")


def drop_common_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from every document the lines that ``index`` calls common.

    Returns ``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``kept``, the other
    lines joined by line breaks. Null and empty texts are one empty line, which
    stays. Repeated rows are cleaned one by one, rows without an id too.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    places = (docs.select("doc_id", "text_hash", F.posexplode_outer(F.transform(_lines(F.col("text")), line_key)).alias("at", "key"))
              .filter(F.length("key") >= index.min_chars).select("doc_id", "text_hash", "at", *_hashed(F.col("key"))))
    hits = stored(places.join(index.common(), _HASH).groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set("at")).alias("dropped")), "common-lines-by-document")
    hits = hits.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "dropped")
    found = docs.join(hits, docs["doc_id"].eqNullSafe(hits["hit_id"]) & (F.col("text_hash") == F.col("hit_hash")), "left")

    def between(lines: Column) -> Column:
        """All lines that stand between dropped ones."""
        first = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda at: at + 1))
        end = F.concat(F.col("dropped"), F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(first, end, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")

    lines = _lines(F.col("text"))
    return found.select(
        "doc_id", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(let(lines, between)).alias("kept"))


def remove_repeated_lines(docs: DataFrame, deliveries: list[DataFrame] | None = None, min_documents: int = 10,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines found in ``min_documents`` documents or more; see ``drop_common_lines``.

    ``deliveries`` are the parts in which the documents came; without them all
    are counted at once. How documents are dealt out makes no difference.
    """
    index = LineIndex(docs.sparkSession, min_documents)
    for delivery in deliveries or [docs]:
        index.add(delivery.select(F.col(text_col).alias("text")))
    return drop_common_lines(docs, index, id_col, text_col)
