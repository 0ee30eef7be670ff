"""Column helpers for work inside a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A table of at most so many narrow rows may go to every executor.
BROADCAST_ROWS = 100_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing ``value`` once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def small_to_all(table: DataFrame) -> DataFrame:
    """Mark a stored table for a broadcast join if its rows are few; else Spark shuffles."""
    few = table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(table) if few else table


def new_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``table`` is called so."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name += "_"
    return name


def _running(values: Column, merge: Callable[[Column, Column], Column], kind: str) -> Column:
    def step(so_far: Column, x: Column) -> Column:
        last = F.get(so_far, F.size(so_far) - 1)
        return F.concat(so_far, F.array(F.when(last.isNull(), x).otherwise(merge(last, x))))

    return F.aggregate(values, F.array().cast(f"array<{kind}>"), step)


def running(values: Column, merge: Callable[[Column, Column], Column], kind: str = "int", block: int = 256) -> Column:
    """For each value of an array its combination with all before it, such as running sums.

    An array can only grow by copying it, so blocks are done one by one and then
    shifted by what came before; long arrays take little more than linear time.
    """
    starts = lambda v: F.sequence(F.lit(0), F.floor((F.size(v) - 1) / block).cast("int"))
    blocks = lambda v: F.transform(starts(v), lambda b: _running(F.slice(v, b * block + 1, F.lit(block)), merge, kind))

    def joined(parts: Column) -> Column:
        totals = _running(F.transform(parts, lambda p: F.get(p, F.size(p) - 1)), merge, kind)
        return let(totals, lambda t: F.flatten(F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(
            F.transform(p, lambda x: merge(F.get(t, i - 1), x))))))

    return let(values, lambda v: F.when(F.size(v) <= block, _running(v, merge, kind)).otherwise(let(blocks(v), joined)))


class Cuts:
    """A long text cut into blocks, so that passages can be read without walking through it from the start."""

    SIZE = 4096

    @classmethod
    def of(cls, text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{cls.SIZE}}}"), F.lit(0))

    @classmethod
    def between(cls, cuts: Column, begin: Column, end: Column) -> Column:
        """The code points from ``begin`` to ``end`` (exclusive)."""
        first = F.floor(begin / cls.SIZE).cast("int")
        near = F.array_join(F.slice(cuts, first + 1, F.floor(end / cls.SIZE).cast("int") - first + 1), "")
        return F.substring(near, begin - first * cls.SIZE + 1, end - begin)
