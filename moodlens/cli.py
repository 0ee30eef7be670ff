"""Command-line entry points: the training job and the scoring jobs.

    python -m moodlens.cli train --family lr --input posts.csv --model models/lr \\
        --predictions out/lr-held-out
    python -m moodlens.cli score-stream --model models/lr --lines incoming/ \\
        --log out/lr-stream --checkpoint ck/lr-stream --duration-ms 86400000
    python -m moodlens.cli score-stream --model models/lr --socket host:8989 ...
    python -m moodlens.cli score-table --model models/lr --input feed.parquet --output out/scored

Inputs ending in ``.csv`` (or given with ``--format csv``) are read as headered
CSV with every field as text; anything else as Parquet. Run them with
``spark-submit`` on a cluster; a plain ``python`` run uses a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.textops import stop_word_list
from moodlens.plans.pipeline import FAMILIES, FeatureSpec
from moodlens.plans.scoring import score_table_batch
from moodlens.plans.training import train_model
from moodlens.sources.csv import read_labelled_csv
from moodlens.sources.models import load_model
from moodlens.streaming.jobs import line_scoring_writer
from moodlens.streaming.runner import run, socket_stream


def read_corpus(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """A labelled corpus with ``row_id`` (added when missing), ``text`` and ``label``."""
    if (fmt or ("csv" if path.lower().endswith(".csv") else "parquet")) == "csv":
        df = read_labelled_csv(spark, path)
    else:
        df = spark.read.parquet(path)
    if "row_id" not in df.columns:
        df = df.withColumn("row_id", F.monotonically_increasing_id())
    if "corpus" not in df.columns:
        df = df.withColumn("corpus", F.lit(None).cast("string"))
    return df


def feature_spec(spark: SparkSession, args) -> FeatureSpec:
    """Tokens only, tokens plus n-grams, or tokens without a stop-word list."""
    if args.stop_words:
        lines = spark.read.text(args.stop_words).select(
            F.col("value").alias("word"), F.lit("en").alias("lang"))
        return FeatureSpec(stop_words=tuple(stop_word_list(lines)))
    if args.ngram:
        return FeatureSpec(ngram=args.ngram)
    return FeatureSpec()


def cmd_train(spark: SparkSession, args) -> None:
    posts = read_corpus(spark, args.input, args.format)
    result = train_model(posts, args.family, corpus=args.corpus, seed=args.seed,
                         model_path=args.model, held_out_path=args.predictions,
                         spec=feature_spec(spark, args))
    print(f"{args.family} held-out weighted F1: {result.weighted_f1:.4f} "
          f"(always-majority baseline {result.baseline_f1:.4f}; "
          f"{result.n_test} held-out rows; rejected {result.rejected})")


def cmd_score_stream(spark: SparkSession, args) -> None:
    model = load_model(spark, args.model)
    if args.socket:
        host, port = args.socket.rsplit(":", 1)
        lines = socket_stream(spark, host, int(port))
    else:
        lines = spark.readStream.text(args.lines)
    writer = line_scoring_writer(model, lines, args.log, args.interval_ms)
    trigger = f"{args.interval_ms // 1000} seconds" if args.duration_ms else None
    run(writer, args.checkpoint, args.duration_ms, trigger)


def cmd_score_table(spark: SparkSession, args) -> None:
    model = load_model(spark, args.model)
    feed = spark.read.parquet(args.input)
    if "value" not in feed.columns and "text" in feed.columns:
        feed = feed.withColumnRenamed("text", "value")
    keep = tuple(c for c in ("msg_id", "arrived_at") if c in feed.columns)
    if keep != ("msg_id", "arrived_at"):
        feed = feed.withColumn("msg_id", F.monotonically_increasing_id()) \
            .withColumn("arrived_at", F.current_timestamp())
    score_table_batch(model, feed, args.output)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="moodlens", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    t = sub.add_parser("train", help="train, tune, save and evaluate one model family")
    t.add_argument("--family", choices=FAMILIES, required=True)
    t.add_argument("--input", required=True)
    t.add_argument("--format", choices=("csv", "parquet"))
    t.add_argument("--model", required=True, help="model folder; a new version is added")
    t.add_argument("--predictions", required=True, help="held-out CSV folder; must not exist")
    t.add_argument("--corpus", default=None, help="train on this corpus only")
    t.add_argument("--seed", type=int, default=42)
    extra = t.add_mutually_exclusive_group()
    extra.add_argument("--ngram", type=int, help="also hash word n-grams of this length")
    extra.add_argument("--stop-words", help="text file of stop words, one per line")
    s = sub.add_parser("score-stream", help="score a line stream in two-minute batches")
    s.add_argument("--model", required=True)
    src = s.add_mutually_exclusive_group(required=True)
    src.add_argument("--lines", help="folder of text files, one message per line")
    src.add_argument("--socket", help="host:port of a line feed")
    s.add_argument("--log", required=True, help="CSV prediction log folder")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--duration-ms", type=int, default=None,
                   help="run time; without it, score what is there and stop")
    s.add_argument("--interval-ms", type=int, default=120_000)
    b = sub.add_parser("score-table", help="score every message of a stored table")
    b.add_argument("--model", required=True)
    b.add_argument("--input", required=True)
    b.add_argument("--output", required=True)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    if spark is None:
        spark = SparkSession.builder.appName(f"moodlens-{args.command}").getOrCreate()
    {"train": cmd_train, "score-stream": cmd_score_stream,
     "score-table": cmd_score_table}[args.command](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
