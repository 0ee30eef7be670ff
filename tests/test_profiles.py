"""Approximate profiles against exact counts, within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from moodlens.functions.text import code_point_length, text_tokens
from moodlens.functions.timefmt import utc_date
from moodlens.operators import feed
from moodlens.sources.tables import labelled_posts, stream_messages


def test_approx_distinct_authors(spark, small_dir):
    msgs = stream_messages(spark, small_dir)
    exact = {r.day: r.n for r in msgs.groupBy(utc_date("arrived_at").alias("day")).agg(
        F.countDistinct("author").alias("n")).collect()}
    approx = {r.day: r.authors for r in feed.approx_distinct_authors(msgs).collect()}
    assert approx.keys() == exact.keys()
    errs = sorted(abs(approx[d] - exact[d]) / exact[d] for d in exact)
    assert errs[-1] <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_length_quantiles(spark, odd_dir):
    posts = labelled_posts(spark, odd_dir)
    lengths = {}
    for r in posts.filter(F.col("text").isNotNull()).select(
            "corpus", code_point_length("text").alias("n")).collect():
        lengths.setdefault(r.corpus, []).append(r.n)
    for r in feed.approx_length_quantiles(posts).collect():
        xs = lengths[r.corpus]
        n = len(xs)
        assert r.length in xs
        assert sum(x < r.length for x in xs) <= (r.q + 0.01) * n
        assert sum(x <= r.length for x in xs) >= (r.q - 0.01) * n


def test_top_terms_of_more_tokens_than_a_sketch_counts(spark):
    # 5,000 rare tokens, and three that every tenth, fifth and second line holds.
    lines = spark.range(20_000).select(
        F.timestamp_seconds(F.lit(0)).alias("arrived_at"),
        F.concat_ws(" ", F.concat(F.lit("rare"), F.col("id") % 5_000),
                    *[F.when(F.col("id") % n == 0, F.lit(t)) for n, t in ((10, "tenth"), (5, "fifth"), (2, "half"))]).alias("value"))
    got = [(r["rank"], r.token, r.df) for r in feed.top_terms_daily(lines, k=3, tracked=1_000).collect()]
    assert [t for _, t, _ in got] == ["half", "fifth", "tenth"] and [r for r, _, _ in got] == [1, 2, 3]
    assert all(abs(df - exact) <= 2.7 / 1_000 * 36_000 for (_, _, df), exact in zip(got, (10_000, 4_000, 2_000)))


def test_top_terms_daily_within_bounds(spark, small_dir):
    msgs = stream_messages(spark, small_dir)
    toks = msgs.select(utc_date("arrived_at").alias("day"),
                       F.explode(F.array_distinct(text_tokens("value"))).alias("token")).filter("token != ''")
    exact = {}
    for r in toks.groupBy("day", "token").count().collect():
        exact.setdefault(r.day, {})[r.token] = r["count"]
    days_n = {r.day: r["count"] for r in msgs.groupBy(utc_date("arrived_at").alias("day")).count().collect()}
    got = {}
    for r in feed.top_terms_daily(msgs).collect():
        got.setdefault(r.day, []).append(r)
    for day, rows in got.items():
        counts = sorted(exact[day].values(), reverse=True)
        d20 = counts[min(19, len(counts) - 1)]
        tol = 0.001 * days_n[day]
        assert len(rows) == min(20, len(counts))
        for r in rows:
            assert exact[day][r.token] >= d20 - tol
            assert abs(r.df - exact[day][r.token]) <= tol
        returned = {r.token for r in rows}
        assert all(t in returned for t, c in exact[day].items() if c > d20 + tol)
