"""Ready-to-run jobs over a folder of the workload's tables.

Every function here takes a ``SparkSession`` and the folder holding the tables
(``labelled_posts``, ``stream_messages``, ``scoring_log``, ``prediction_log``,
``hand_labels``, ``stop_words``) and returns the job's result as a DataFrame. Side outputs
(quarantine tables, CSV logs, saved models, stream checkpoints) go to fresh
folders under the session's shared working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions.text import code_point_length
from moodlens.operators import audit, corpus, feed, features, runlog, sampling, textops
from moodlens.operators.labelstore import LabelStore
from moodlens.plans import backfill, labelling, messagetable, models, retraining, scoring, threshold
from moodlens.plans.pipeline import LR, RF, SVC, FeatureSpec
from moodlens.plans.store import train_and_store, trained_model, trained_models
from moodlens.plans.training import DEFAULT_CORPUS
from moodlens.session import new_run_dir, spread
from moodlens.sources import tables as T
from moodlens.sources.csv import HELD_OUT_SCHEMA, read_csv, write_csv
from moodlens.streaming import jobs as S
from moodlens.streaming.runner import feed_stream, replayed_feed

log = logging.getLogger("moodlens")


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus, spread over the cores when stored in too few pieces."""
    return spread(T.labelled_posts(spark, folder))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feed, spread over the cores when stored in too few pieces."""
    return spread(T.stream_messages(spark, folder))


# ------------------------------------------------------------------ corpus


def label_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Raw corpus labels, their numeric reading, class (0, 1, or 4 as 1) and validity."""
    return corpus.label_cast(T.labelled_posts(spark, folder))


def load_labelled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows; rejected rows go to a quarantine table, their counts to one beside it."""
    posts = T.labelled_posts(spark, folder)
    split = corpus.load_labelled_corpus(posts)
    quarantine = new_run_dir(spark, "corpus-quarantine")
    split.rejected.write.mode("errorifexists").parquet(quarantine)
    counts = f"{quarantine}-counts"
    corpus.rejection_counts(spark.read.parquet(quarantine)).write.parquet(counts)
    log.info("rejected corpus rows are in %s, their counts per reason in %s", quarantine, counts)
    return split.accepted


def corpus_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows that cannot be trained on, with the raw label and the reason."""
    return corpus.load_labelled_corpus(T.labelled_posts(spark, folder)).rejected


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per corpus and class, unusable labels as null, with their share of the corpus."""
    return corpus.class_balance(T.labelled_posts(spark, folder))


def label_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw label string per corpus with its count and the class it maps to."""
    return corpus.label_value_profile(T.labelled_posts(spark, folder))


def corpus_text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per corpus: rows, missing and distinct texts, lengths, tokens, texts that clean to ''."""
    return corpus.corpus_text_stats(_posts(spark, folder))


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of always predicting each corpus's majority class: the floor for any model."""
    return corpus.majority_baseline(corpus.accepted_rows(T.labelled_posts(spark, folder)))


def conflicting_corpus_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that reach the features identically but carry both classes in a corpus."""
    return corpus.conflicting_corpus_labels(corpus.accepted_rows(_posts(spark, folder)))


def top_terms_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty tokens found in most rows of each corpus and class."""
    return corpus.top_terms_by_class(corpus.accepted_rows(_posts(spark, folder)))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile text length per corpus."""
    return feed.approx_length_quantiles(T.labelled_posts(spark, folder))


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus text with control characters and spaces trimmed from both ends."""
    return textops.trim_text(_posts(spark, folder))


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus text with ASCII punctuation deleted."""
    return textops.strip_punctuation(_posts(spark, folder))


def squeeze_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus text with runs of a repeated character cut to two."""
    return textops.squeeze_repeats(_posts(spark, folder))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned text (trim, strip punctuation, squeeze) that the tokenizer receives."""
    return textops.clean_text(_posts(spark, folder))


def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case tokens of every corpus text, as the feature stage sees them."""
    return textops.tokenize_text(_posts(spark, folder))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus tokens without the English stop words (cleaned like texts)."""
    return textops.remove_stop_words(_posts(spark, folder), T.stop_words(spark, folder))


def word_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Word bigrams of every corpus text's tokens."""
    return textops.word_ngrams(_posts(spark, folder), 2)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The repeatable train or test side of every usable corpus row."""
    return sampling.train_test_split(corpus.accepted_rows(T.labelled_posts(spark, folder)))


def fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The cross-validation fold of every training-side corpus row."""
    return sampling.fold_assignment(corpus.accepted_rows(T.labelled_posts(spark, folder)))


def prediction_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write held-out style predictions as headerless CSV and read them back."""
    acc = corpus.accepted_rows(T.labelled_posts(spark, folder))
    records = acc.select(
        "text", "label",
        F.when(code_point_length("text") >= 100, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )
    path = new_run_dir(spark, "held-out-csv")
    write_csv(records, path)
    return read_csv(spark, path, HELD_OUT_SCHEMA)


# ---------------------------------------------------------------- features


def hashed_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per hash bucket (width 1000) for every corpus row."""
    return features.hashed_term_frequency(_posts(spark, folder))


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """IDF weight and document frequency of every hash bucket over the corpus rows."""
    return features.idf_weights(_posts(spark, folder))


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight per (row, bucket) over the corpus rows, as the classifiers see them."""
    return features.tfidf_vectors(_posts(spark, folder))


def hash_bucket_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tokens, occupied buckets and colliding tokens at each grid width."""
    return features.hash_bucket_collisions(_posts(spark, folder))


# ------------------------------------------------------------------- models


def _train(spark: SparkSession, folder: str, family: str,
           spec: FeatureSpec = FeatureSpec()) -> DataFrame:
    result = train_and_store(spark, folder, family, DEFAULT_CORPUS, spec)
    log.info("%s (%s) held-out weighted F1 %.4f (majority baseline %.4f) on %d rows; "
             "rejected %s", family, spec.variant, result.weighted_f1, result.baseline_f1,
             result.n_test, result.rejected)
    return result.held_out


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train, tune and save logistic regression on cluster_posts; its held-out predictions."""
    return _train(spark, folder, LR)


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Train, tune and save a 100-tree random forest on cluster_posts; its held-out predictions."""
    return _train(spark, folder, RF)


def train_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Train, tune and save a linear SVM on cluster_posts; its held-out predictions."""
    return _train(spark, folder, SVC)


def ngram_logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """The logistic-regression job with word bigrams hashed beside the tokens."""
    return _train(spark, folder, LR, FeatureSpec(ngram=2))


def stop_word_logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """The logistic-regression job with English stop words removed before hashing."""
    words = textops.stop_word_list(T.stop_words(spark, folder))
    return _train(spark, folder, LR, FeatureSpec(stop_words=tuple(words)))


def grid_search_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean five-fold weighted F1 of every grid candidate of each family, winner marked."""
    return models.grid_search_cross_validation(spark, folder)


def corpus_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out weighted F1 of logistic regression trained on each corpus, ranked."""
    return models.corpus_selection(spark, folder)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per family: held-out F1, majority baseline and hand-checked stream figures."""
    return models.model_comparison(spark, folder)


def held_out_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of each family's stored model on its held-out rows."""
    return models.held_out_confusion(spark, folder)


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per family: rows scored before and after a save and load, and how many changed."""
    return models.model_round_trip(spark, folder)


def tune_decision_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the stored model's predictions at each threshold; saves a model with the best."""
    return threshold.tune_decision_threshold(spark, folder)


def retrain_with_hand_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out stream lines scored by the current model and by one that also learned from hand labels."""
    return retraining.retrain_with_hand_labels(spark, folder)


def fit_logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of one L2 logistic regression on the whole cluster_posts corpus."""
    return models.fit_logistic_coefficients(spark, folder)


def fit_svm_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of one unregularised linear SVM on the whole cluster_posts corpus."""
    return models.fit_svm_coefficients(spark, folder)


def fit_forest_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Size, depth, weight and root split of each tree of one 100-tree forest."""
    return models.fit_forest_trees(spark, folder)


def score_table_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored feed message scored by the stored logistic-regression model."""
    model, _ = trained_model(spark, folder, LR)
    return scoring.score_table_batch(model, _feed(spark, folder),
                                     new_run_dir(spark, "scored-table"))


def author_predicted_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Positive share per sender with at least 50 messages, by the stored model."""
    model, _ = trained_model(spark, folder, LR)
    return scoring.author_predicted_sentiment(model, T.stream_messages(spark, folder))


# ------------------------------------------------------------ audit of logs


def prediction_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed log lines; unparseable ones also go to a quarantine table."""
    lg = T.prediction_log(spark, folder)
    audit.log_quarantine(lg).write.mode("errorifexists").parquet(
        new_run_dir(spark, "prediction-log-quarantine"))
    return audit.prediction_log_scan(lg)


def prediction_log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction-log lines that cannot be parsed, with the failing field."""
    return audit.log_quarantine(T.prediction_log(spark, folder))


def hand_label_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the submissions into a new persistent label table; its current view."""
    store = LabelStore(spark, new_run_dir(spark, "hand-label-table"))
    store.upsert(T.hand_labels(spark, folder))
    return store.current()


def hand_label_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """One true label per labelled line by majority of the raters' kept labels."""
    return audit.hand_label_consensus(T.hand_labels(spark, folder))


def hand_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged lines whose raters disagree, with the message."""
    return audit.hand_label_conflicts(T.prediction_log(spark, folder), T.hand_labels(spark, folder))


def labeller_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Raw agreement and Cohen's kappa for each pair of raters."""
    return audit.labeller_agreement(T.hand_labels(spark, folder))


def labeller_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Each rater's agreement with the majority on lines several raters labelled."""
    return audit.labeller_accuracy(T.hand_labels(spark, folder))


def labeller_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions per rater and day: rows, distinct rows, lines, unusable labels."""
    return audit.labeller_workload(T.hand_labels(spark, folder))


def attach_hand_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged prediction with its human true label, or null."""
    return audit.attach_hand_labels(T.prediction_log(spark, folder), T.hand_labels(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Logged predictions against true labels per model, as a long confusion matrix."""
    return audit.confusion_matrix(T.prediction_log(spark, folder), T.hand_labels(spark, folder))


def export_labelled_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Scored lines, also written as one headerless CSV folder per model."""
    rows = audit.export_rows(T.prediction_log(spark, folder), T.hand_labels(spark, folder))
    path = new_run_dir(spark, "labelled-sample")
    audit.write_labelled_sample(rows, path)
    return rows


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Class-weighted F1 and class-1 F1 of the logged predictions per model."""
    return audit.weighted_f1(T.prediction_log(spark, folder), T.hand_labels(spark, folder))


def class_share(spark: SparkSession, folder: str) -> DataFrame:
    """True and predicted class shares per model."""
    return audit.class_share(T.prediction_log(spark, folder), T.hand_labels(spark, folder))


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable random sample of 100 logged lines per model for hand labelling."""
    return audit.review_sample(T.prediction_log(spark, folder), 100, 42)


def metrics_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-checked accuracy and class-1 F1 per model and day of the batch stamp."""
    return audit.metrics_by_day(T.prediction_log(spark, folder), T.hand_labels(spark, folder))


def model_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Messages scored in the same batch by several models with different classes."""
    return audit.model_disagreement(T.prediction_log(spark, folder))


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each model's log is labelled, multiply labelled and tied."""
    return audit.label_coverage(T.prediction_log(spark, folder), T.hand_labels(spark, folder))


def log_batch_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, valid and positive predictions per model and batch of the log."""
    return audit.log_batch_volume(T.prediction_log(spark, folder))


def audit_stream_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: confusion counts, precision, recall, F1, accuracy, weighted F1."""
    return audit.audit_stream_predictions(T.prediction_log(spark, folder), T.hand_labels(spark, folder))


# ------------------------------------------------------- the live run's log


def reconcile_scoring_log(spark: SparkSession, folder: str) -> DataFrame:
    """Feed messages that the live run lost, logged twice, stamped wrongly or left unscored."""
    return runlog.reconcile_scoring_log(T.stream_messages(spark, folder), T.scoring_log(spark, folder))


def stream_scoring_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch of the live run: lines, and how long they waited for the batch's end."""
    return runlog.stream_scoring_latency(T.stream_messages(spark, folder), T.scoring_log(spark, folder))


def feed_vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: the share of feed tokens that the default training corpus never showed."""
    known = corpus.accepted_rows(_posts(spark, folder)).filter(F.col("corpus") == DEFAULT_CORPUS)
    return runlog.feed_vocabulary_drift(_feed(spark, folder), known)


def backfill_missed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The feed messages that the live run did not score, scored and added to its log."""
    model, _ = trained_model(spark, folder, LR)
    return backfill.backfill_missed(model, T.stream_messages(spark, folder), T.scoring_log(spark, folder),
                                    new_run_dir(spark, "backfilled-log"))


def refresh_scored_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feed message with its text, sender and logged sentiment."""
    return messagetable.refresh_scored_messages(T.stream_messages(spark, folder), T.scoring_log(spark, folder),
                                                new_run_dir(spark, "scored-messages"))


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and hashtag: how many messages carry it and what share was called positive."""
    return feed.hashtag_sentiment(refresh_scored_messages(spark, folder))


def error_prone_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per model: the tokens of hand-labelled lines, and how often it errs on them."""
    return audit.error_prone_terms(T.prediction_log(spark, folder), T.hand_labels(spark, folder))


def select_messages_to_label(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The feed's ``n`` wordings that the stored model is least sure of and nobody has labelled."""
    model, _ = trained_model(spark, folder, LR)
    return labelling.select_messages_to_label(
        model, _feed(spark, folder), T.prediction_log(spark, folder), T.hand_labels(spark, folder), n)


# ------------------------------------------------------------ feed profiles


def readable_batch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's two-minute batch end as a timestamp and as UTC text."""
    return feed.readable_batch_time(T.stream_messages(spark, folder))


def stream_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Empty, blank, control-character, CR-terminated and overlong lines per day."""
    return feed.stream_line_quality(_feed(spark, folder))


def stream_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Copies, re-deliveries and distinct messages per day of the feed."""
    return feed.stream_duplicate_report(T.stream_messages(spark, folder))


def stream_top_authors_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The ten senders with most distinct messages per day, with their share."""
    return feed.stream_top_authors_daily(T.stream_messages(spark, folder))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct senders per day of the feed."""
    return feed.approx_distinct_authors(T.stream_messages(spark, folder))


def approx_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty tokens in most feed lines of each day."""
    return feed.top_terms_daily(_feed(spark, folder))


# --------------------------------------------------------------- streaming


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def ingest_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feed as a stream in a table partitioned by arrival date."""
    out, ck = _dirs(spark, "ingest")
    return S.ingest_message_stream(feed_stream(spark, folder), out, ck)


def stream_clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed, stamp each line with its two-minute batch and clean it."""
    out, ck = _dirs(spark, "stream-clean")
    return S.stream_clean_text(feed_stream(spark, folder), out, ck)


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and keep messages that arrived over five minutes late."""
    out, ck = _dirs(spark, "stream-late")
    return S.stream_late_messages(feed_stream(spark, folder), out, ck)


def stream_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines and distinct ids per two-minute arrival batch of the stream."""
    out, ck = _dirs(spark, "stream-batch-counts")
    return S.stream_batch_counts(feed_stream(spark, folder), out, ck)


def stream_author_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids per sender and arrival hour of the stream."""
    out, ck = _dirs(spark, "stream-author-hours")
    return S.stream_author_hourly_counts(feed_stream(spark, folder), out, ck)


def stream_sent_time_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per ten-minute send-time window with a ten-minute watermark."""
    out, ck = _dirs(spark, "stream-sent-windows")
    return S.stream_sent_time_windows(feed_stream(spark, folder), out, ck)


def stream_dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The stream without copies and re-deliveries within one hour."""
    out, ck = _dirs(spark, "stream-dedupe")
    buckets = 4 * spark.sparkContext.defaultParallelism
    return S.stream_dedupe_redeliveries(feed_stream(spark, folder), out, ck, key_buckets=buckets)


def score_message_stream(spark: SparkSession, folder: str, batches: int = 4,
                         run_ms: int = 60_000) -> DataFrame:
    """Score the feed in arrival order with the stored model; appends a CSV prediction log.

    The stored feed is replayed in ``batches`` micro-batches on a timer, each
    spread over all cores. The live job stops after ``run_ms``; a second session
    with the same checkpoint then takes in what is left.
    """
    model, _ = trained_model(spark, folder, LR)
    base = new_run_dir(spark, "stream-scoring")
    cores = spark.sparkContext.defaultParallelism
    stream = replayed_feed(T.stream_messages(spark, folder), f"{base}/feed", batches * cores, cores)
    places = f"{base}/log", f"{base}/table", f"{base}/checkpoint"
    S.score_message_stream(model, stream, *places, run_ms=run_ms, processing_time="1 second", stop_when_idle=True)
    return S.score_message_stream(model, stream, *places)


def stream_multi_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the streamed feed with all three stored models, one column each."""
    families = (LR, RF, SVC)
    fitted = {fam: m for fam, (m, _) in zip(
        families, trained_models(spark, folder, [(fam, DEFAULT_CORPUS) for fam in families]))}
    out, ck = _dirs(spark, "stream-multi-scoring")
    return S.stream_multi_model_scoring(fitted, feed_stream(spark, folder), out, ck)


def stream_predicted_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of streamed lines the stored model calls positive, per arrival hour."""
    model, _ = trained_model(spark, folder, LR)
    out, ck = _dirs(spark, "stream-predicted-share")
    return S.stream_predicted_share(model, feed_stream(spark, folder), out, ck)
