"""Shards of near-equal size by histogram sort.

Rows are ordered by a key that puts equal texts side by side. The keys at which
one shard ends and the next begins are found without sorting: each round counts
the exact bytes below evenly spaced probe keys and places new probes only
around the boundaries that are still too far from their target. Then every row
knows its shard and moves once.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlens.llm.slots import number_within
from moodlens.session import work_root

#: Hex digits by which each round narrows a boundary: 256 probes around each.
PROBE_DIGITS = 2
AFTER = "~"  # sorts after every hex digit


def _hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 16, "0")


def find_splitters(keys: DataFrame, targets: list[int], tolerance: float) -> list[str]:
    """Keys below which the weights add up to ``targets``, each within ``tolerance``.

    ``keys`` has ``key``, a hex string of fixed length, and ``weight``. A boundary
    is final when it is near enough, or when one row alone stands in its way.
    The driver sees at most 256 sums for each open boundary.
    """
    found: dict[int, str] = {}
    open_ones = {i: ("", 0) for i in range(len(targets))}
    depth = 0
    while open_ones:
        depth += PROBE_DIGITS
        parents = sorted({prefix for prefix, _ in open_ones.values()})
        near = keys.filter(F.substring("key", 1, depth - PROBE_DIGITS).isin(parents)) if parents != [""] else keys
        sums = defaultdict(list)
        for r in (near.groupBy(F.substring("key", 1, depth).alias("probe"))
                  .agg(F.sum("weight").alias("w"), F.min("key").alias("lo"), F.max("key").alias("hi")).collect()):
            sums[r.probe[:-PROBE_DIGITS]].append((r.probe, r.w, r.lo == r.hi))
        still = {}
        for i, (parent, below) in open_ones.items():
            for probe, weight, single in sorted(sums[parent]):
                if below + weight >= targets[i]:
                    break
                below += weight
            else:
                found[i] = parent + AFTER
                continue
            low, high = targets[i] - below, below + weight - targets[i]
            if min(low, high) <= tolerance or single:
                found[i] = probe if low < high else probe + AFTER
            else:
                still[i] = (probe, below)
        open_ones = still
    return [found[i] for i in range(len(targets))]


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.001,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` ranges of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (place in the shard, gapless from 0). A shard's size
    misses the mean by at most ``tolerance`` of it, or by one row. Equal texts
    share a shard unless their group must be split to stay within that. Null
    texts count as empty; repeated rows and ids are told apart by their place
    in the table. An empty table gives no rows.
    """
    spark = docs.sparkSession
    work_root(spark)
    raw = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    keys = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.length(raw).cast("long") + 1).alias("weight"),
        F.crc32(raw).alias("text_crc32"),
        F.concat(_hex(F.xxhash64(raw)), _hex(F.xxhash64(F.col(id_col))),
                 _hex(F.monotonically_increasing_id())).alias("key"),
    ).checkpoint()
    total = keys.agg(F.sum("weight")).first()[0] or 0
    if total:
        splitters = find_splitters(keys, [total * i // shards for i in range(1, shards)],
                                   tolerance * total / shards)
    else:
        splitters = []
    bounds = F.array(*map(F.lit, splitters)) if splitters else F.array().cast("array<string>")
    placed = keys.withColumn("shard", F.size(F.filter(bounds, lambda b: F.col("key") >= b)))
    return number_within(placed, "shard", ["key"], "slot").select(
        "doc_id", F.col("weight").alias("size"), "text_crc32", "shard", F.col("slot").cast("long"))
