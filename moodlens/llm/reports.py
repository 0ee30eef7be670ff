"""Each operator over a folder that holds the tables it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.decontamination import benchmark_passages
from moodlens.llm.importance import resample_good
from moodlens.llm.line_dedup import remove_repeated_lines
from moodlens.llm.near_duplicates import near_duplicates
from moodlens.llm.packing import pack_documents
from moodlens.llm.pii import EXACT, find_personal_data, listed
from moodlens.llm.quality_rules import apply_quality_rules
from moodlens.llm.search import search
from moodlens.llm.sharding import shard_documents
from moodlens.llm.suffix_dedup import remove_repeated_passages
from moodlens.llm.token_counts import count_tokens
from moodlens.llm.toxicity import with_toxicity
from moodlens.sources.tables import input_files, read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near-equal bytes, to be read by as many trainers."""
    return shard_documents(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return pack_documents(documents(spark, folder))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return benchmark_passages(documents(spark, folder), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Size and repetition of each document, and whether it is good enough to train on."""
    return apply_quality_rules(documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, to plan budgets and find those beyond 1024."""
    return count_tokens(documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(documents(spark, folder))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of the exact spans, and all spans."""
    exact = F.col("pii.exact")
    count = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long")
    return find_personal_data(documents(spark, folder)).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in EXACT),
        F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"), listed(F.col("pii.all")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labels of others."""
    return with_toxicity(documents(spark, folder), read_table(spark, folder, "labels"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a resampling towards good ones keeps."""
    return resample_good(documents(spark, folder), read_table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur more than once."""
    return remove_repeated_passages(documents(spark, folder))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, to look for leaks and sources."""
    return search(documents(spark, folder), read_table(spark, folder, "benchmark"))


def documents_without_common_lines(spark: SparkSession, folder: str, deliveries: int = 4) -> DataFrame:
    """What is left of each document without lines found in ten documents or more.

    The table's files are taken in as ``deliveries`` parts, as they would arrive.
    """
    docs = documents(spark, folder)
    files = input_files(docs)
    parts = [spark.read.schema(docs.schema).parquet(*files[k::deliveries]) for k in range(min(deliveries, len(files)))]
    return remove_repeated_lines(docs, parts).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
