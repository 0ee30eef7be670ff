"""Cleaning and tokenizing rules, checked on hand-written cases."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import SQLTransformer, Tokenizer
from pyspark.sql import functions as F

from moodlens.functions.text import clean_text, ngrams, squeeze_repeats, text_tokens, tokenize, trim_edges
from moodlens.operators.textops import remove_stop_words
from moodlens.plans.pipeline import clean_sql

# (raw text, cleaned, tokens)
CASES = [
    ("  Sooooo GOOD!!!  ", "Soo GOOD", ["soo", "good"]),
    ("\thi\n", "hi", ["hi"]),
    ("@pat_x it's #1 :)", "patx its 1 ", ["patx", "its", "1"]),
    ("a   b", "a  b", ["a", "", "b"]),
    ("! hi", " hi", ["", "hi"]),
    ("a.a.a", "aa", ["aa"]),
    ("AAAaaa", "AAaa", ["aaaa"]),
    ("1000000", "100", ["100"]),
    ("&quot;ok&quot;", "quotokquot", ["quotokquot"]),
    ("http://www.example.com/a", "httpwwexamplecoma", ["httpwwexamplecoma"]),
    ("¿qué… “sí”", "¿qué… “sí”", ["¿qué…", "“sí”"]),
    ("😀😀😀😀", "😀😀", ["😀😀"]),
    ("a\n\n\nb", "a\n\n\nb", ["a", "", "", "b"]),
    ("", "", [""]),
    ("!!!", "", [""]),
    ("! !", " ", []),
    ("\x00x\x0b", "x", ["x"]),
    ("x   ", "x  ", ["x  "]),
    ("a\r\n\r\n", "a", ["a"]),
    ("b   c", "b   c", ["b   c"]),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(i, raw) for i, (raw, _, _) in enumerate(CASES)] + [(len(CASES), None)]
    return spark.createDataFrame(rows, "id int, text string")


def test_clean_and_tokens(cases):
    got = {r.id: (r.c, r.t) for r in cases.select(
        "id", clean_text("text").alias("c"), text_tokens("text").alias("t")).collect()}
    for i, (_, cleaned, toks) in enumerate(CASES):
        assert got[i] == (cleaned, toks), CASES[i][0]
    assert got[len(CASES)] == (None, None)


def test_tokens_equal_mllib_tokenizer(cases):
    df = cases.filter(F.col("text").isNotNull()).select("id", clean_text("text").alias("c"))
    out = Tokenizer(inputCol="c", outputCol="mllib").transform(df.withColumn("ours", tokenize("c")))
    for r in out.collect():
        assert r.ours == r.mllib


def test_pipeline_clean_stage_equals_expression(cases):
    staged = SQLTransformer(statement=clean_sql()).transform(cases)
    for r in staged.select("cleaned", clean_text(F.coalesce("text", F.lit(""))).alias("e")).collect():
        assert r.cleaned == r.e


def test_trim_is_idempotent_and_keeps_nbsp(spark):
    df = spark.createDataFrame([("  x \t",), (" ",)], "t string")
    rows = df.select(trim_edges("t").alias("a"), trim_edges(trim_edges("t")).alias("b")).collect()
    assert [r.a for r in rows] == ["  x", ""]
    assert all(r.a == r.b for r in rows)


def test_squeeze_is_idempotent(spark):
    df = spark.createDataFrame([("aaaa!!!!  bbb",)], "t string")
    r = df.select(squeeze_repeats("t").alias("a"), squeeze_repeats(squeeze_repeats("t")).alias("b")).first()
    assert r.a == r.b == "aa!!  bb"


def test_ngrams(spark):
    df = spark.createDataFrame([(["", "hi", "you"],), (["one"],), ([],)], "t array<string>")
    got = [r.g for r in df.select(ngrams("t", 2).alias("g")).collect()]
    assert got == [[" hi", "hi you"], [], []]


def test_long_stop_word_list_works_like_a_short_one(spark):
    # Made-up posts and stop words.
    posts = spark.createDataFrame([(1, "! !"), (2, "the cat and the hat"), (3, None), (4, "")], "row_id long, text string")
    short = [("the", "en"), ("and", "en"), ("chat", "fr")]
    long = short + [(f"unseen{i}", "en") for i in range(10_001)]
    results = []
    for words in (short, long):
        listed = spark.createDataFrame(words, "word string, lang string")
        results.append({r.row_id: r.filtered for r in remove_stop_words(posts, listed).collect()})
    assert results[0] == results[1]
    assert results[0][2] == ["cat", "hat"] and set(results[0]) == {1, 2, 4}
