"""CSV corpora and prediction logs: reading by name, lossless round trips, and
the layout of hand-labelled samples."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from moodlens.operators import audit
from moodlens.sources.csv import (
    HELD_OUT_SCHEMA, SPARK_DEFAULT, read_csv, read_labelled_csv, read_prediction_log, write_csv,
    write_held_out,
)


def test_labelled_csv_binds_columns_by_name(spark):
    d = tempfile.mkdtemp(prefix="corpus-csv-")
    with open(os.path.join(d, "a.csv"), "w") as f:
        # Made-up posts; the header puts label first and adds a column.
        f.write("label,extra,text\n1,x,what a lovely morning\n0,y,missed the bus again\n4,z,\"tea, toast\"\n")
    df = read_labelled_csv(spark, d)
    rows = sorted((r.text, r.label) for r in df.select("text", "label").collect())
    assert rows == [("missed the bus again", "0"), ("tea, toast", "4"), ("what a lovely morning", "1")]
    assert dict(df.dtypes)["label"] == "string"


def test_lossless_round_trip_and_existing_path(spark):
    rows = [("", 1.0, 0.0), ("a\nb", 0.0, 1.0), ("x\ry", 1.0, 1.0), ('q"u\\o,t\te', 0.0, 0.0),
            ("  edge  ", 1.0, 0.0), ('"@x hi""', 1.0, 1.0), ("\r", 0.0, 0.0), ("a\r\n", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "text string, label double, prediction double")
    path = tempfile.mkdtemp(prefix="held-out-") + "/out"
    write_held_out(df, path)
    back = read_csv(spark, path, HELD_OUT_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    with pytest.raises(Exception):
        write_held_out(df, path)


def _sample_rows(tp, fp, fn, tn):
    # Made-up scored messages: (prediction, label) pairs in the given counts.
    pairs = [(1, 1)] * tp + [(1, 0)] * fp + [(0, 1)] * fn + [(0, 0)] * tn
    return [(f"{1704067200000 + 120000 * i} ms", f"message number {i}", p, y) for i, (p, y) in enumerate(pairs)]


def test_labelled_samples_give_expected_figures(spark):
    d = tempfile.mkdtemp(prefix="labelled-sample-")
    lr = _sample_rows(60, 9, 14, 18)
    rf = _sample_rows(62, 22, 7, 10)
    with open(os.path.join(d, "lr.csv"), "w", newline="") as f:
        for t, text, p, y in lr:
            f.write(f"{t},{text},{p},{y}\n")
    with open(os.path.join(d, "rf.csv"), "w", newline="") as f:
        # CR CR LF line ends, as some logs were written.
        for t, text, p, y in rf:
            f.write(f"{t},\"\\@{text}\"\"\",{p},{y}\r\r\n")
    df = read_prediction_log(spark, d, dialect=SPARK_DEFAULT, with_label=True).withColumn(
        "model", F.when(F.col("source_file").endswith("lr.csv"), "lr").otherwise("rf"))
    assert df.filter(F.col("label").isNull() | F.col("prediction").isNull()).count() == 0
    assert df.filter(F.col("batch_ms").isNull()).count() == 0
    rep = {r.model: r for r in audit.binary_report(audit.confusion_counts(df, ["model"])).collect()}
    assert (rep["lr"].tp, rep["lr"].fp, rep["lr"].fn, rep["lr"].tn) == (60, 9, 14, 18)
    assert (rep["rf"].tp, rep["rf"].fp, rep["rf"].fn, rep["rf"].tn) == (62, 22, 7, 10)
    assert round(rep["lr"].f1, 6) == 0.839161 and round(rep["rf"].weighted_f1, 6) == 0.682998


def test_files_with_different_headers_are_read_together(spark):
    # Made-up posts.
    folder = tempfile.mkdtemp(prefix="three headers ")
    for name, text in (("a", "label,text\n1,good\n4,\"so, so\"\n"), ("b", "text,\"author\",label\nbad,ann,0\n"),
                       ("c", "label,text\n,\n"), ("empty", "")):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(text)
    rows = read_labelled_csv(spark, folder).select("text", "label", "author").collect()
    assert sorted(map(tuple, rows), key=str) == [("bad", "0", "ann"), ("good", "1", None), ("so, so", "4", None), (None, None, None)]


@pytest.mark.parametrize("header", ["text,lable", "text", "label,text,text"])
def test_a_file_without_text_or_label_stops_the_job(spark, header):
    folder = tempfile.mkdtemp(prefix="bad-header-")
    for name, line in (("a", "text,label"), ("b", header)):
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(f"{line}\nx,1,y\n")
    with pytest.raises(ValueError, match="b.csv"):
        read_labelled_csv(spark, folder)


def test_headered_round_trip_loses_nothing(spark):
    rows = [("", None), (None, ""), ("a\nb", " 1"), ("x\ry\r\n", "\\"), ('q"u\\o,t\te""', "4"), ("  edge\x0b ", "\r")]
    base = tempfile.mkdtemp(prefix="headered-") + "/out"
    table = spark.createDataFrame(rows, "text string, label string")
    write_csv(table, f"{base}/a", header=True)
    write_csv(table.select("label", "text"), f"{base}/b", header=True)
    back = read_labelled_csv(spark, f"{base}/*", multi_line=True).select("text", "label").collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows * 2, key=str)
