"""Profiles of the raw message feed, as stored tables.

The feed (``msg_id, arrived_at, sent_at, author, lang, value``) holds exact
copies, re-deliveries of a message under a later arrival time, late and
blank lines, and one sender that floods it. These reports measure all of that
per UTC day or hour. Every count is a hash aggregate with map-side partial
results, so a flooding sender or a busy day never lands whole in one task;
distinct counts run as Spark's two-level distinct aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.functions.text import code_point_length, text_tokens, trim_edges
from moodlens.functions.timefmt import (
    batch_end, readable_utc, utc_date, utc_hour,
)
from moodlens.operators.topk import top_k_per_group

# Java regex: any control character other than tab, LF and CR.
CONTROL_PATTERN = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"

# Lines longer than this many code points count as overlong.
LONG_LINE_CHARS = 1000


def readable_batch_time(feed: DataFrame) -> DataFrame:
    """Each message's two-minute batch end, as a timestamp and as UTC text."""
    return feed.select(
        "msg_id", "arrived_at", batch_end("arrived_at").alias("batch_end")
    ).withColumn("batch_text", readable_utc("batch_end"))


def stream_line_quality(feed: DataFrame) -> DataFrame:
    """Blank, control-character, CR-terminated and overlong lines per UTC day."""
    v = F.col("value")
    chars = code_point_length(v)
    return feed.groupBy(utc_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v == "").alias("n_empty"),
        F.count_if((v != "") & (trim_edges(v) == "")).alias("n_blank"),
        F.count_if(v.rlike(CONTROL_PATTERN)).alias("n_control"),
        F.count_if(v.endswith("\r")).alias("n_cr_end"),
        F.count_if(chars > LONG_LINE_CHARS).alias("n_long"),
        F.max(chars).cast("bigint").alias("max_chars"),
    )


def stream_duplicate_report(feed: DataFrame) -> DataFrame:
    """Copies, re-deliveries and distinct messages per UTC day of arrival.

    A re-delivery is a distinct (msg_id, arrived_at) pair that is not the
    message's first arrival. Each message has exactly one first arrival, so
    re-deliveries per day = distinct pairs per day - first arrivals per day:
    two aggregates and a join of two day-sized tables, with no join on msg_id.
    """
    rows = feed.select("msg_id", "arrived_at", utc_date("arrived_at").alias("day"))
    per_day = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("msg_id", "arrived_at").alias("n_pairs"),
        F.countDistinct("msg_id").alias("n_ids"),
    )
    firsts = (
        rows.groupBy("msg_id").agg(F.min("arrived_at").alias("first"))
        .groupBy(utc_date("first").alias("day")).agg(F.count(F.lit(1)).alias("n_first"))
    )
    return per_day.join(firsts, "day", "left").select(
        "day", "n_rows",
        (F.col("n_rows") - F.col("n_pairs")).alias("n_copies"),
        (F.col("n_pairs") - F.coalesce(F.col("n_first"), F.lit(0))).alias("n_redelivered"),
        "n_ids",
    )


def stream_top_authors_daily(feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with most distinct messages per UTC day, with their share."""
    rows = feed.select("msg_id", "author", utc_date("arrived_at").alias("day"))
    per_author = rows.filter(F.col("author").isNotNull()).groupBy("day", "author").agg(
        F.countDistinct("msg_id").alias("n_ids")
    )
    totals = rows.groupBy("day").agg(F.countDistinct("msg_id").alias("day_ids"))
    top = top_k_per_group(
        per_author, ["day"], [F.col("n_ids").desc(), F.col("author").asc()], k
    )
    return top.join(totals, "day").select(
        "day", F.col("rank").cast("int"), "author", "n_ids",
        (F.col("n_ids") / F.col("day_ids")).alias("share"),
    )


def stream_author_hourly_counts(feed: DataFrame) -> DataFrame:
    """Rows and distinct messages per sender (null is a group) and UTC hour."""
    return feed.groupBy("author", utc_hour("arrived_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("msg_id").alias("n_ids"),
    )


def stream_batch_counts(feed: DataFrame) -> DataFrame:
    """Lines, blank lines and distinct messages per two-minute arrival batch."""
    return feed.groupBy(batch_end("arrived_at").alias("batch_end")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(trim_edges("value") == "").alias("n_blank"),
        F.countDistinct("msg_id").alias("n_ids"),
    )


def late_messages(feed: DataFrame, threshold_s: float = 300.0) -> DataFrame:
    """Rows that arrived more than ``threshold_s`` seconds after they were sent."""
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("sent_at")
    return feed.filter(
        F.col("sent_at").isNotNull() & (delay_us > F.lit(int(round(threshold_s * 1_000_000))))
    ).select(
        "msg_id", "author", "sent_at", "arrived_at",
        (delay_us / F.lit(1_000_000.0)).alias("delay_s"),
    )


def approx_distinct_authors(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders per UTC day (HyperLogLog++, relative sd ``rsd``)."""
    return feed.groupBy(utc_date("arrived_at").alias("day")).agg(
        F.approx_count_distinct("author", rsd).alias("authors")
    )


def top_terms_daily(feed: DataFrame, k: int = 20, tracked: int = 100_000) -> DataFrame:
    """The ``k`` tokens in most rows of each UTC day, by estimated document frequency.

    Each task keeps one frequent-items sketch a day, and only sketches are shuffled and
    merged. A sketch counts ``tracked`` tokens; a day with more different ones is off
    by at most ``2.7 / tracked`` of its (row, token) pairs, which for lines of up to 37
    different tokens is below 0.001 of its rows. Tokens of equal frequency come in any order.
    """
    # explode_outer: a plain explode makes the optimizer add a "has tokens"
    # filter that repeats the whole tokenizing expression at the scan.
    toks = feed.select(
        utc_date("arrived_at").alias("day"),
        F.explode_outer(F.array_distinct(text_tokens("value"))).alias("token"),
    ).filter(F.col("token").isNotNull() & (F.col("token") != ""))
    top = toks.groupBy("day").agg(F.expr(f"approx_top_k(token, {k}, {tracked})").alias("top"))
    return top.select("day", F.posexplode("top").alias("i", "found")).select(
        "day", (F.col("i") + 1).alias("rank"), F.col("found.item").alias("token"), F.col("found.count").alias("df"))


def approx_length_quantiles(posts: DataFrame, quantiles=(0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate text-length quantiles per corpus (Greenwald-Khanna sketches)."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = posts.filter(F.col("text").isNotNull()).groupBy("corpus").agg(
        F.percentile_approx(code_point_length("text"), qs, accuracy).alias("lengths")
    )
    return agg.select(
        "corpus", F.posexplode("lengths").alias("i", "length")
    ).select(
        "corpus", qs[F.col("i")].alias("q"), F.col("length").cast("bigint")
    )


#: '#' and the letters, marks, digits and underscores after it, unless such a character or '&' stands before.
HASHTAG = r"(?<![\p{L}\p{M}\p{Nd}_&])#([\p{L}\p{M}\p{Nd}_]+)"


def hashtag_sentiment(messages: DataFrame) -> DataFrame:
    """Per day and hashtag: messages, those with a class, and the share called positive.

    ``messages`` has one row per message (``arrived_at``, ``text``, ``prediction``),
    which counts once for each of its hashtags, whatever their case.
    """
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG), F.lit(1)), F.lower))
    return (messages.select(utc_date("arrived_at").alias("day"), "prediction", F.explode(tags).alias("hashtag"))
            .groupBy("day", "hashtag").agg(
                F.count("*").alias("n_messages"), F.count("prediction").alias("n_scored"),
                F.count_if(F.col("prediction") == 1.0).alias("n_positive"))
            .withColumn("positive_share", F.when(F.col("n_scored") > 0, F.col("n_positive") / F.col("n_scored"))))
