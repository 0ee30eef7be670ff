"""Plan properties that matter at scale: no Python on the hot path, pruned
scans, pushed filters and per-task top-k limits before the shuffle."""

from __future__ import annotations

import pytest

from moodlens import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    "clean_text", "tokenize_text", "word_ngrams", "remove_stop_words", "hashed_term_frequency",
    "top_terms_by_class", "conflicting_corpus_labels", "corpus_text_stats",
    "audit_stream_predictions", "attach_hand_labels", "labeller_agreement",
    "stream_duplicate_report", "stream_top_authors_daily", "approx_top_terms",
    "review_sample", "model_disagreement",
]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, small_dir, name):
    plan = plan_of(getattr(catalog, name)(spark, small_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan, name


@pytest.mark.parametrize("name", ["top_terms_by_class", "stream_top_authors_daily", "review_sample"])
def test_top_k_limited_before_the_shuffle(spark, small_dir, name):
    plan = plan_of(getattr(catalog, name)(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_estimated_top_terms_shuffle_sketches_only(spark, small_dir):
    plan = plan_of(catalog.approx_top_terms(spark, small_dir))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "hashpartitioning(day" in exchanges[0] and "partial_approx_top_k" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(catalog.stream_top_authors_daily(spark, small_dir))
    assert "ReadSchema: struct<msg_id:bigint,arrived_at:timestamp,author:string>" in plan
    assert "value" not in plan.split("ReadSchema")[1].split("\n")[0]
    plan = plan_of(catalog.log_batch_volume(spark, small_dir))
    assert "ReadSchema: struct<model:string,batch_time:string,prediction:string>" in plan


def test_null_author_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(catalog.stream_top_authors_daily(spark, small_dir))
    assert "PushedFilters: [IsNotNull(author)]" in plan


@pytest.mark.parametrize("name", ["top_terms_by_class", "approx_top_terms", "hash_bucket_collisions"])
def test_tokenizing_is_not_repeated_in_an_inferred_filter(spark, small_dir, name):
    # A plain explode lets the optimizer add "size(tokens) > 0" below the
    # explode, copying the whole tokenizing expression into a scan filter.
    plan = plan_of(getattr(catalog, name)(spark, small_dir))
    assert "size(CASE WHEN" not in plan
