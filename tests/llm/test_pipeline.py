"""The corpus pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, toxicity string, spans string"
WORDS = [a + b for a in "bdfklmnprst" for b in ("a", "e", "io", "uth", "en", "ol")]
TOXIC, COPIES, LEAKED, CONTACT, ODD = range(0, 300, 5), range(1000, 1030), 2000, 2001, range(3000, 3004)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Documents of each kind that a stage looks for; insults and contact data are made up."""
    rng, base = random.Random(1), str(tmp_path_factory.mktemp("tables"))
    texts = {i: sentence(rng, 60) + (f" zorkish{i % 3} blargs" if i in TOXIC else "") for i in range(300)}
    common, item = sentence(rng, 80), sentence(rng, 30)
    texts |= {i: common for i in COPIES}
    texts |= {LEAKED: f"{sentence(rng, 40)} {item}", CONTACT: f"{sentence(rng, 40)} jane@mail.example {sentence(rng, 20)}"}
    texts |= dict(zip(ODD, (None, "", " \n", sentence(rng, 20_000))))
    rows = [(i, t, len(t or ""), "own", "own") for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[1]], SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i in TOXIC)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_each_stage_takes_out_its_own_kind(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = {r.doc_id for r in docs.collect()}
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = out.collect()
        assert {(r.toxicity, r.spans) for r in rows} == {("own", "own")}
        left[name] = {r.doc_id: r for r in rows}
    assert everything - set(left["toxicity"]) == set(TOXIC)
    assert everything - set(left["near_duplicates"]) == set(COPIES[1:])
    assert everything - set(left["decontamination"]) == {LEAKED}
    assert everything == set(left["personal_data"])
    changed = left["personal_data"][CONTACT]
    assert " [EMAIL] " in changed.text and changed.n_chars == len(changed.text)


def test_the_whole_run_packs_what_is_left(spark, folder):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    assert packed == {*range(300), COPIES[0], CONTACT, *ODD} - set(TOXIC)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0
