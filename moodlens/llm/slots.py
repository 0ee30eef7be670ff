"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, order: list[str], name: str,
                  n_slices: int = 1024) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps within each ``group``.

    A group may hold most of the table, so each is dealt into ``n_slices`` slices
    by a hash of the ``order`` columns; rows are numbered within a slice and
    shifted by the sizes of the slices before it. Rows that tie in ``order`` get
    different numbers.
    """
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(n_slices)))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(group, "_slice").agg(F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
              .drop("_rows"))
    inside = Window.partitionBy(group, "_slice").orderBy(*order)
    return (dealt.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(before, [group, "_slice"])
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_slice", "_before", "_inside"))
