"""Merging a scoring log's small files, on small made-up lines."""

from __future__ import annotations

import pytest

from moodlens.plans import compaction
from moodlens.plans.compaction import COLUMNS, compact_logs, compacted_lines, logged_lines
from moodlens.session import path_exists
from moodlens.sources.csv import write_csv

DAY = 86_400_000
#: made-up lines with damaged quoting, line ends, edge white space, nulls and odd stamps
LINES = [(f"{DAY} ms", 'a "quoted, \\" text\r\n', "1.0"), (f"{DAY} ms", 'a "quoted, \\" text\r\n', "1.0"),
         (f" {2 * DAY - 1} ms\t", " ", ""), ("ms", "", None), (None, None, "0.0"), ("123456789012345 ms", "\r", "x")]
DAYS = ["1970-01-02", "1970-01-02", "1970-01-02", None, None, None]


def _log(spark, folder, run, batch, lines=LINES):
    rows = spark.createDataFrame(lines, "batch_time string, text string, prediction string")
    write_csv(rows.repartition(3), f"{folder}/run_id={run}/batch_id={batch}")


def _expected(models):
    return sorted(((m, d, *line) for m in models for d, line in zip(DAYS, LINES)), key=repr)


def _rows(table):
    return sorted(((r.model, r.day and str(r.day), r.batch_time, r.text, r.prediction) for r in table.select(*COLUMNS).collect()), key=repr)


def test_later_batches_and_new_runs_are_taken_in_once(spark, tmp_path):
    logs, path = {"lr": f"{tmp_path}/lr", "rf": f"{tmp_path}/rf", "none yet": f"{tmp_path}/none"}, f"{tmp_path}/merged"
    assert compact_logs(spark, logs, path).isEmpty()
    _log(spark, logs["lr"], "a", 9)
    _log(spark, logs["rf"], "b", 0)
    assert _rows(compact_logs(spark, logs, path)) == _expected(["lr", "rf"])
    _log(spark, logs["lr"], "a", 10)
    _log(spark, logs["lr"], "c", 0)
    assert _rows(logged_lines(spark, logs, path)) == _expected(["lr", "lr", "lr", "rf"])
    assert _rows(compacted_lines(spark, path)) == _expected(["lr", "rf"])
    for _ in range(2):  # the repeated run finds nothing new
        assert _rows(compact_logs(spark, logs, path)) == _expected(["lr", "lr", "lr", "rf"])
    assert _rows(logged_lines(spark, logs, path)) == _expected(["lr", "lr", "lr", "rf"])
    assert path_exists(spark, f"{path}/step=1") and not path_exists(spark, f"{path}/step=2")


def test_a_day_of_many_batches_becomes_one_file(spark, tmp_path):
    for batch in range(5):
        _log(spark, f"{tmp_path}/log", "a", batch, LINES[:3])
    merged = compact_logs(spark, {"lr": f"{tmp_path}/log"}, f"{tmp_path}/merged")
    assert merged.count() == 15 and len(merged.inputFiles()) == 1


def test_a_compaction_that_breaks_off_changes_nothing(spark, tmp_path, monkeypatch):
    logs, path = {"lr": f"{tmp_path}/lr"}, f"{tmp_path}/merged"
    _log(spark, logs["lr"], "a", 0)

    def crash(*_):
        raise OSError("executor and driver lost")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(compaction, "commit", crash)
        compact_logs(spark, logs, path)
    assert compacted_lines(spark, path).isEmpty()
    assert _rows(logged_lines(spark, logs, path)) == _expected(["lr"])
    assert _rows(compact_logs(spark, logs, path)) == _expected(["lr"])
