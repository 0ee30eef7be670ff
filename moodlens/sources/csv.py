"""CSV scans and sinks for corpora and prediction logs.

Two dialects are offered:

* ``spark_default``: Spark's defaults, the layout older prediction logs were written
  in (backslash escape, edge white space trimmed on write, one record per line
  on read). It cannot carry every text unchanged.
* ``lossless``: quotes escaped by doubling, every field quoted, white space kept,
  multi-line records on read. Every string survives a write and read-back,
  including '' (which stays '' rather than null), line breaks, carriage
  returns, quotes, backslashes, commas and tabs. Multi-line files cannot be
  split between tasks, so prefer Parquet for large intermediate data.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from moodlens.sources.tables import input_files

SPARK_DEFAULT = "spark_default"
LOSSLESS = "lossless"

# How the lossless dialect writes a null field. Spark's reader maps a quoted
# empty field to its null marker unless the marker is something else, so null
# gets a marker of its own (NUL, backslash, N, NUL) and '' stays ''.
NULL_MARK = "\u0000\\N\u0000"

_WRITE_OPTIONS = {
    SPARK_DEFAULT: {},
    LOSSLESS: {
        "quote": '"',
        "escape": '"',
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "emptyValue": '""',
        "nullValue": NULL_MARK,
        "lineSep": "\n",
    },
}

_READ_OPTIONS = {
    SPARK_DEFAULT: {},
    LOSSLESS: {
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "emptyValue": "",
        "nullValue": NULL_MARK,
        "mode": "FAILFAST",
        # A fixed record separator: with detection on, a file whose first field
        # holds a lone CR would take CR as the separator and turn quoted CRs
        # into LFs.
        "lineSep": "\n",
    },
}


def _header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in a CSV file's first line; none for an empty file."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        line = jvm.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line.removeprefix("\ufeff")]), ())) if line else ()


def read_labelled_csv(spark: SparkSession, path: str, multi_line: bool = False,
                      required: tuple[str, ...] = ("text", "label")) -> DataFrame:
    """Read headered corpus CSV files with every field as text; columns bound by name.

    Each file's own header names its columns, in any order. Files with the same
    header are read together, so a job has as many scans as there are different
    headers. A column that only some files have is null in the others; a file
    without one of the ``required`` columns stops the job. Only the first line of
    each file is read ahead, to learn its header. ``label`` stays a string so that the
    label parser, not the CSV reader, decides what is a class.
    """
    files = input_files(spark.read.text(path))
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: _header(spark, file), files))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        missing = [c for c in required if header.count(c) != 1]
        if header and missing:
            raise ValueError(f"the header of {file} must name these columns once: {', '.join(missing)}")
        if header:
            by_header.setdefault(header, []).append(file)
    if not by_header:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in required))
    options = {"header": "true", **(_READ_OPTIONS[LOSSLESS] if multi_line else {})}
    parts = [spark.read.options(**options).schema(StructType([StructField(c, StringType()) for c in header])).csv(group)
             for header, group in by_header.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_csv(df: DataFrame, path: str, dialect: str = LOSSLESS,
              mode: str = "errorifexists", partition_by: list[str] | None = None,
              header: bool = False) -> None:
    """Write CSV, headerless unless asked for; by default fail when the path already exists."""
    writer = df.write.mode(mode).option("header", str(header).lower())
    writer = writer.options(**_WRITE_OPTIONS[dialect])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str,
             dialect: str = LOSSLESS) -> DataFrame:
    """Read headerless CSV by position with a fixed schema."""
    reader = spark.read.schema(schema).option("header", "false")
    for k, v in _READ_OPTIONS[dialect].items():
        if v is not None:
            reader = reader.option(k, v)
    return reader.csv(path)


def write_held_out(df: DataFrame, path: str, dialect: str = LOSSLESS) -> None:
    """Held-out predictions as headerless ``text, label, prediction``."""
    write_csv(df.select("text", "label", "prediction"), path, dialect)


HELD_OUT_SCHEMA = "text string, label double, prediction double"
STREAM_LOG_SCHEMA = "time string, text string, prediction double"
LABELLED_SAMPLE_SCHEMA = "time string, text string, prediction double, label double"


def read_prediction_log(spark: SparkSession, path: str, dialect: str = LOSSLESS,
                        with_label: bool = False) -> DataFrame:
    """Read a stream prediction log (``time, text, prediction[, label]``).

    Every field is read as text and the classes are parsed afterwards, so a
    file with CR CR LF line ends (a stray CR left on the last field) or a
    damaged value yields a null class instead of a failed job. ``batch_ms`` is
    the number in a ``'<epoch ms> ms'`` stamp.
    """
    from moodlens.functions.labels import binary_class
    from moodlens.operators.audit import parse_batch_ms

    names = ["time", "text", "prediction"] + (["label"] if with_label else [])
    schema = ", ".join(f"{n} string" for n in names)
    raw = read_csv(spark, path, schema, dialect)
    parsed = raw.select(
        "time", "text",
        *[binary_class(c).alias(c) for c in names[2:]],
        parse_batch_ms("time").alias("batch_ms"),
        F.input_file_name().alias("source_file"),
    )
    return parsed
