"""Turning ML vectors into plain columns.

MLlib keeps features in a ``VectorUDT`` column. Reports and tests want them as
rows of ``(index, value)``. Spark has no built-in accessor for the indices of a
sparse vector, but ``to_json`` writes a vector in its storage layout
(type, size, indices, values), which ``from_json`` reads back as a struct. The
round trip runs in the JVM, row by row, with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_VECTOR_SCHEMA = (
    "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"
)


def vector_struct(c: Column | str) -> Column:
    """A vector as ``struct<type, size, indices, values>``, its storage layout."""
    col = F.col(c) if isinstance(c, str) else c
    return F.from_json(F.to_json(F.struct(col.alias("v"))), _VECTOR_SCHEMA)["v"]


def struct_entries(parsed: Column | str) -> Column:
    """Entries of a ``vector_struct`` column as ``array<struct<index, value>>``."""
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    dense_index = F.sequence(F.lit(0), F.size(p["values"]) - 1)
    indices = F.when(p["type"] == 1, dense_index).otherwise(p["indices"])
    return F.when(
        F.size(p["values"]) > 0,
        F.arrays_zip(indices.alias("index"), p["values"].alias("value")),
    ).otherwise(F.array().cast("array<struct<index:int,value:double>>"))


def vector_entries(c: Column | str) -> Column:
    """Stored entries of a vector as ``array<struct<index:int, value:double>>``.

    Sparse vectors give their stored entries (explicit zeros included); dense
    vectors give every position. Where a DataFrame step is possible, select
    ``vector_struct`` first and apply ``struct_entries`` in the next step, so
    the vector is parsed once per row.
    """
    return struct_entries(vector_struct(c))
