"""Text-preparation steps as table operations over a corpus.

Each step adds one column to the rows it is given and keeps the row count; none
of them shuffles. They expose, one at a time, what the model pipeline does to a
text before hashing it.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions import text as T


def trim_text(posts: DataFrame) -> DataFrame:
    return posts.select("row_id", "text", T.trim_edges("text").alias("trimmed"))


def strip_punctuation(posts: DataFrame) -> DataFrame:
    return posts.select("row_id", "text", T.strip_punctuation("text").alias("stripped"))


def squeeze_repeats(posts: DataFrame) -> DataFrame:
    return posts.select("row_id", "text", T.squeeze_repeats("text").alias("squeezed"))


def clean_text(posts: DataFrame) -> DataFrame:
    return posts.select("row_id", "text", T.clean_text("text").alias("cleaned"))


def tokenize_text(posts: DataFrame) -> DataFrame:
    """Tokens of every non-null text, as the feature stage sees them."""
    return (
        posts.filter(F.col("text").isNotNull())
        .select("row_id", T.text_tokens("text").alias("tokens"))
        .withColumn("n_tokens", F.size("tokens"))
    )


def word_ngrams(posts: DataFrame, n: int = 2) -> DataFrame:
    """Word n-grams of every non-null text (empty tokens included)."""
    tokens = posts.filter(F.col("text").isNotNull()).select(
        "row_id", T.text_tokens("text").alias("tokens"))
    return (
        tokens.select("row_id", T.ngrams("tokens", n).alias("ngrams"))
        .withColumn("n_ngrams", F.size("ngrams"))
    )


def cleaned_stop_words(stop_words: DataFrame, lang: str = "en") -> DataFrame:
    """The list's words for ``lang``, cleaned like texts and lower-cased, distinct."""
    return (
        stop_words.filter(F.col("lang") == lang)
        .select(F.lower(T.clean_text("word")).alias("word"))
        .distinct()
    )


def stop_word_list(stop_words: DataFrame, lang: str = "en") -> list[str]:
    """The cleaned list as Python strings, as a model keeps it among its settings."""
    return sorted(r.word for r in cleaned_stop_words(stop_words, lang).collect())


def remove_stop_words(posts: DataFrame, stop_words: DataFrame, lang: str = "en") -> DataFrame:
    """Tokens of every non-null text without the cleaned stop words, in order."""
    rows = posts.filter(F.col("text").isNotNull()).select(
        "row_id", T.text_tokens("text").alias("tokens")
    )
    remover = StopWordsRemover(inputCol="tokens", outputCol="filtered", caseSensitive=True,
                               stopWords=stop_word_list(stop_words, lang))
    return remover.transform(rows).select("row_id", "filtered")
