"""Label and prediction parsing."""

from __future__ import annotations

from moodlens.functions.labels import binary_class, corpus_label, numeric_value

# (raw, numeric value, corpus class, prediction/hand-label class)
CASES = [
    ("0", 0.0, 0.0, 0.0), ("1", 1.0, 1.0, 1.0), (" 1", 1.0, 1.0, 1.0), ("1.0", 1.0, 1.0, 1.0),
    ("4", 4.0, 1.0, None), ("2", 2.0, None, None), ("-1", -1.0, None, None),
    ("NaN", None, None, None), ("nan", None, None, None), ("positive", None, None, None),
    ("", None, None, None), ("1e0", None, None, None), ("0 ", 0.0, 0.0, 0.0),
    ("\t1\r\n", 1.0, 1.0, 1.0), ("1.0 ms", None, None, None), (None, None, None, None),
    ("-0", -0.0, 0.0, 0.0), ("pos", None, None, None), ("?", None, None, None),
]


def test_label_parsing(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, raw string")
    rows = {r.i: r for r in df.select(
        "i", numeric_value("raw").alias("v"), corpus_label("raw").alias("c"),
        binary_class("raw").alias("b")).collect()}
    for i, (raw, v, c, b) in enumerate(CASES):
        assert (rows[i].v, rows[i].c, rows[i].b) == (v, c, b), raw
