"""Hashed term-frequency and TF-IDF features as tables.

The models use MLlib's ``HashingTF`` (MurmurHash3 x86 32-bit, seed 42, of each
token's UTF-8 bytes, non-negative modulo the width) and ``IDF``
(``ln((m + 1) / (df + 1))``, no minimum frequency). These operators run the same
stages and lay their vectors out as ``(row_id, bucket, value)`` rows, so the
features a model sees can be inspected, joined and compared.

Hashing and weighting are per row and need no shuffle; fitting IDF is one
global aggregate whose size is the width, not the data.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.text import text_tokens
from moodlens.functions.vectors import struct_entries, vector_struct

# Feature widths searched by the trainers' grid.
GRID_WIDTHS = (10, 100, 1000)
DEFAULT_WIDTH = 1000


def with_tokens(posts: DataFrame) -> DataFrame:
    """Rows with non-null text and their tokens (empty tokens included)."""
    return posts.filter(F.col("text").isNotNull()).select(
        "row_id", text_tokens("text").alias("tokens")
    )


def hashed_vectors(tokens: DataFrame, width: int = DEFAULT_WIDTH,
                   input_col: str = "tokens", output_col: str = "tf") -> DataFrame:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=width).transform(tokens)


def _explode_vector(df: DataFrame, vec_col: str, value_name: str) -> DataFrame:
    """``(row_id, bucket, value)`` rows; the vector is parsed once per row."""
    parsed = df.select("row_id", vector_struct(vec_col).alias("_v"))
    return parsed.select("row_id", F.inline(struct_entries("_v"))).select(
        "row_id", F.col("index").alias("bucket"), F.col("value").alias(value_name)
    )


def hashed_term_frequency(posts: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per (row_id, bucket) with the row's token count in that bucket."""
    return _explode_vector(hashed_vectors(with_tokens(posts), width), "tf", "tf")


def fit_idf(tf: DataFrame, input_col: str = "tf", output_col: str = "tfidf") -> IDFModel:
    return IDF(inputCol=input_col, outputCol=output_col, minDocFreq=0).fit(tf)


def idf_weights(posts: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """``bucket, df, idf`` for every bucket 0..width-1, unseen buckets included.

    The fitted model carries ``width`` numbers; they become a small table.
    """
    model = fit_idf(hashed_vectors(with_tokens(posts), width))
    return idf_table(posts.sparkSession, model)


def idf_table(spark: SparkSession, model: IDFModel) -> DataFrame:
    rows = [
        (i, int(d), float(w))
        for i, (d, w) in enumerate(zip(model.docFreq, model.idf.toArray()))
    ]
    return spark.createDataFrame(rows, "bucket int, df bigint, idf double")


def tfidf_vectors(posts: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per (row_id, bucket) with tf > 0: ``tf * idf`` over these rows."""
    tf = hashed_vectors(with_tokens(posts), width)
    model = fit_idf(tf)
    return _explode_vector(model.transform(tf), "tfidf", "tfidf")


def hash_bucket_collisions(posts: DataFrame, widths=GRID_WIDTHS) -> DataFrame:
    """Distinct tokens, occupied buckets and collisions at each width.

    The vocabulary is computed once; each token is hashed at every width in
    the same pass and the (width, bucket) pairs are counted together.
    """
    # explode_outer: a plain explode makes the optimizer add a "has tokens"
    # filter that repeats the whole tokenizing expression at the scan.
    vocab = with_tokens(posts).select(F.explode_outer("tokens").alias("token")) \
        .filter(F.col("token").isNotNull()).distinct()
    hashed = vocab.select(F.array("token").alias("one"))
    for w in widths:
        hashed = HashingTF(inputCol="one", outputCol=f"v{w}", numFeatures=w).transform(hashed)
    parsed = hashed.select(*[vector_struct(f"v{w}")["indices"][0].alias(f"b{w}") for w in widths])
    pairs = parsed.select(F.explode(F.array(*[
        F.struct(F.lit(w).alias("width"), F.col(f"b{w}").alias("bucket")) for w in widths
    ])).alias("p")).select("p.width", "p.bucket")
    buckets = pairs.groupBy("width", "bucket").agg(F.count(F.lit(1)).alias("n"))
    return buckets.groupBy("width").agg(
        F.sum("n").cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_buckets"),
        F.max("n").alias("max_per_bucket"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("collided"),
    ).select(F.col("width").cast("int"), "n_tokens", "n_buckets", "max_per_bucket", "collided")
