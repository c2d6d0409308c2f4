"""The staged reporting job resumes from its stage log instead of redoing work."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import tables_dir

from ledgerwatch.plans import end_to_end, storage
from ledgerwatch.plans.end_to_end import STAGE_LOG, STAGES, run_reporting
from ledgerwatch.session import new_run_dir


def test_rerun_resumes_and_does_not_reload(spark):
    root = new_run_dir(spark, "test-reporting")
    now = dt.datetime(2026, 5, 1)
    # Pretend an earlier run finished only the load stage.
    from ledgerwatch.plans.load import TablePaths, load_extract
    from ledgerwatch.sources.tables import raw_lines
    report = load_extract(spark, raw_lines(spark, tables_dir("sf0.001")), TablePaths(f"{root}/load"),
                          now=now)
    storage.publish(spark, f"{root}/{STAGE_LOG}", f"load\t{report.rows_loaded}\n")
    first = {r["stage"]: r["rows"] for r in run_reporting(spark, tables_dir("sf0.001"), root, now).collect()}
    assert list(first) == list(STAGES) and first["load"] == report.rows_loaded
    again = {r["stage"]: r["rows"] for r in run_reporting(spark, tables_dir("sf0.001"), root, now).collect()}
    assert again == first
    assert spark.read.parquet(f"{root}/load/load_log").count() == 1


def test_stop_between_a_commit_and_its_mark_repeats_nothing(spark, monkeypatch):
    root = new_run_dir(spark, "test-reporting")
    run = lambda: run_reporting(spark, tables_dir("sf0.001"), root, dt.datetime(2026, 5, 1))
    mark = end_to_end._mark

    def stop_before(stage):
        def stopped(spark, root, done):
            if stage in done:
                raise KeyboardInterrupt
            mark(spark, root, done)
        monkeypatch.setattr(end_to_end, "_mark", stopped)
        with pytest.raises(KeyboardInterrupt):
            run()

    stop_before("load")
    stop_before("corrections")
    monkeypatch.setattr(end_to_end, "_mark", mark)
    rows = {r["stage"]: r["rows"] for r in run().collect()}
    store = end_to_end.VersionedTable(f"{root}/table")
    assert spark.read.parquet(f"{root}/load/load_log").count() == 1 and len(store.changes(spark)) == 1
    assert store.audit_log(spark).count() == rows["corrections"]
