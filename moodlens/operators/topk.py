"""Top-k rows per group.

``row_number() <= k`` over a window is what Spark recognises for its
group-limit optimisation: each map task keeps only its own best ``k`` rows per
group before the shuffle (a partial ``WindowGroupLimit``), so a group holding a
third of all rows still sends at most ``k`` rows per task to the final sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` first rows of each group under ``order``, numbered 1..k.

    ``order`` must be a total order (end it with a unique tie-breaker) so the
    ranks are deterministic.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
