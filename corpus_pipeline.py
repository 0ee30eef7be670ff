"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns the documents
it keeps with all their columns; the last returns the packed pieces. Between
stages the documents are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.columns import new_name
from moodlens.llm.decontamination import benchmark_passages
from moodlens.llm.near_duplicates import near_duplicates
from moodlens.llm.packing import pack_documents
from moodlens.llm.pii import find_personal_data, redact
from moodlens.llm.storage import stored
from moodlens.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from moodlens.sources.tables import read_table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold; null and empty texts stay."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out(F.col("doc_id")))
    model = train_toxicity(docs.select("doc_id", "text"), labels)
    score = new_name(docs, "toxicity")
    return score_toxicity(docs, model, name=score).filter(F.col(score) < TOXIC_FROM).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; repeated rows count once."""
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return (docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not repeat the benchmark; a contaminated row takes others of its id with it."""
    found = benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    bad = found.filter("contaminated").select(F.col("doc_id").alias("_bad_id")).distinct()
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_bad_id"]), "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind in brackets, ``n_chars`` brought up to date."""
    spans = new_name(docs, "spans")
    clean = redact(F.col("text"), F.col(f"{spans}.all"))
    found = find_personal_data(docs, name=spans).withColumn("text", clean).drop(spans)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
