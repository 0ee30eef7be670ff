"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodlens.session import new_run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` as Parquet under the shared folder and read it back.

    Like a checkpoint, this cuts the lineage and survives lost executors. In
    loops it is also cheaper: a checkpoint hands on what the optimizer inferred
    about its columns, which grows with every join.
    """
    path = new_run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
