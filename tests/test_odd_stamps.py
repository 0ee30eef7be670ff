"""Stamps and token ends that only look regular."""

from moodlens.functions.text import tokenize
from moodlens.operators.audit import prediction_log_scan


def test_tokens_end_like_the_feature_stage(spark):
    texts = spark.createDataFrame([("a \u0085",), ("a b  ",), ("  ",)], "t string")
    assert [r.tokens for r in texts.select(tokenize("t").alias("tokens")).collect()] == [["a", "\x85"], ["a", "b"], []]


def test_huge_and_unclean_stamps(spark):
    rows = [(i, "lr", "f", stamp, "x", "1.0") for i, stamp in enumerate(("99999999999999999 ms", "5 ms ", "5 ms"))]
    log = spark.createDataFrame(
        rows, "log_id long, model string, source_file string, batch_time string, text string, prediction string")
    got = {r.log_id: r for r in prediction_log_scan(log).collect()}
    assert got[0].batch_ms == 99999999999999999 and got[0].batch_ts is None
    assert got[1].batch_ms is None and got[2].batch_ts is not None
