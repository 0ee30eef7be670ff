"""Saving and loading fitted pipelines without deleting earlier saves.

A model path is a folder of versions. Each save writes a new version folder
``v<nanoseconds>-<random>`` and, once the model is completely written, a
``_COMMITTED`` marker inside it. Loading takes the newest committed version,
so a new save replaces the earlier model for every reader, a save that died
half-way is never loaded, and no earlier files are removed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

COMMITTED = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def save_model(spark: SparkSession, model: PipelineModel, path: str,
               notes: dict | None = None) -> str:
    """Write ``model`` as the newest version under ``path``; return its folder.

    ``notes`` (figures of the run that produced the model) are stored with it
    as ``notes.json`` before the version is committed.
    """
    version = f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    model.write().save(version)
    if notes is not None:
        target, fs = _fs(spark, f"{version}/notes.json")
        out = fs.create(target, False)
        out.write(bytearray(json.dumps(notes).encode("utf-8")))
        out.close()
    marker, fs = _fs(spark, f"{version}/{COMMITTED}")
    fs.create(marker, False).close()
    return version


def load_notes(spark: SparkSession, version: str) -> dict:
    """The ``notes`` stored with a saved version."""
    text = spark.read.option("wholetext", "true").text(f"{version}/notes.json").first()[0]
    return json.loads(text)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder under ``path``, or None."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return None
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v") and fs.exists(_fs(spark, f"{path.rstrip('/')}/{name}/{COMMITTED}")[0]):
            return f"{path.rstrip('/')}/{name}"
    return None


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the newest committed version saved under ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved model under {path}")
    return PipelineModel.load(version)


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())
