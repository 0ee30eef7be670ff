"""Repeatable train/test splits and cross-validation folds.

Sides and folds come from a salted hash of the text itself, not from
``randomSplit``: the same text always lands on the same side and in the same
fold (so copies never straddle the split), and the assignment does not change
when the data is partitioned differently. Split and folds use different salts,
so the folds do not follow the split's pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


def _unit_bucket(text: Column, salt: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), F.coalesce(text, F.lit(""))), F.lit(buckets))


def split_side(text: Column | str, seed: int = 42, train_percent: int = 70) -> Column:
    """``'train'`` for about ``train_percent``% of distinct texts, else ``'test'``."""
    t = F.col(text) if isinstance(text, str) else text
    b = _unit_bucket(t, f"split:{seed}:", 10_000)
    return F.when(b < train_percent * 100, F.lit(TRAIN)).otherwise(F.lit(TEST))


def fold_of(text: Column | str, seed: int = 42, num_folds: int = 5) -> Column:
    """Fold number in ``0..num_folds-1``, equal for equal texts."""
    t = F.col(text) if isinstance(text, str) else text
    return _unit_bucket(t, f"fold:{seed}:", num_folds).cast("int")


def train_test_split(accepted: DataFrame, seed: int = 42) -> DataFrame:
    return accepted.select("row_id", split_side("text", seed).alias("side"))


def with_side(accepted: DataFrame, seed: int = 42) -> DataFrame:
    return accepted.withColumn("side", split_side("text", seed))


def fold_assignment(accepted: DataFrame, seed: int = 42, num_folds: int = 5) -> DataFrame:
    """Folds for the training-side rows of the split with the same seed."""
    train = with_side(accepted, seed).filter(F.col("side") == TRAIN)
    return train.select("row_id", fold_of("text", seed, num_folds).alias("fold"))


def check_folds(train_with_folds: DataFrame, num_folds: int = 5, fold_col: str = "fold") -> None:
    """Fail clearly when a fold is empty (too few distinct training texts)."""
    present = {
        r[0] for r in train_with_folds.groupBy(fold_col).count().select(fold_col).collect()
    }
    missing = sorted(set(range(num_folds)) - present)
    if missing:
        raise ValueError(
            f"cross-validation folds {missing} are empty: too few distinct training texts"
        )
