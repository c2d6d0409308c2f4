"""Batch load, quarantine, ids, strict mode, append by name, CSV binding and layout."""

from __future__ import annotations

import datetime as dt
import glob
import threading
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from conftest import tables_dir
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from rows import line, raw_frame

from ledgerwatch import schema
from ledgerwatch.operators import lines
from ledgerwatch.plans import layout
from ledgerwatch.plans.catalog import create_loads_table
from ledgerwatch.plans.dashboard import publish_kpi_views
from ledgerwatch.plans.load import (TablePaths, append_by_name, load_extract, load_files, read_quarantine,
                                    read_transactions, verify_table)
from ledgerwatch.plans.reporting import loaded_transactions
from ledgerwatch.session import LINE_WRITES, new_run_dir
from ledgerwatch.sources.tables import raw_lines


def test_load_reconciles_and_ids_stay_unique_across_loads(spark):
    paths = TablePaths(new_run_dir(spark, "test-load"))
    raw = raw_lines(spark, tables_dir("odd"))
    first = load_extract(spark, raw, paths, now=dt.datetime(2026, 5, 1))
    assert first.rows_loaded + first.lines_quarantined == raw.count()
    second = load_extract(spark, raw, paths, now=dt.datetime(2026, 5, 2))
    table = read_transactions(spark, paths)
    assert table.count() == 2 * first.rows_loaded == second.table_rows
    assert table.select("id").distinct().count() == table.count()
    v = verify_table(spark, paths).collect()[0]
    assert (v["row_count"], v["fraud_count"]) == (second.table_rows, second.table_fraud_rows)
    stopped = read_quarantine(spark, paths)
    assert stopped.where(F.col("reject_reason").isNull() & (F.size("violations") == 0)).count() == 0
    assert stopped.count() == 2 * first.lines_quarantined


def test_empty_table_verification(spark):
    paths = TablePaths(new_run_dir(spark, "test-empty"))
    load_extract(spark, raw_frame(spark, [line(1, amount="0")]), paths)
    v = verify_table(spark, paths).collect()[0]
    assert (v["row_count"], v["fraud_count"]) == (0, None)


def test_strict_mode_fails_on_refusal(spark):
    paths = TablePaths(new_run_dir(spark, "test-strict"))
    with pytest.raises(Exception, match="schema violation"):
        load_extract(spark, raw_frame(spark, [line(1), line(2, step=None)]), paths, strict=True)


def test_append_by_name_ignores_order_and_fills_missing(spark):
    path = new_run_dir(spark, "test-append")
    base = loaded_transactions(spark, tables_dir("sf0.001")).withColumn("id", F.lit(1).cast("long"))
    cols = base.columns
    append_by_name(base.select(*reversed(cols)), path, schema.TRANSACTIONS)
    append_by_name(base.drop("loaded_at").select(*cols[3:] + cols[:3]), path, schema.TRANSACTIONS)
    back = spark.read.schema(schema.TRANSACTIONS).parquet(path)
    assert back.count() == 2 * base.count()
    assert back.where(F.col("loaded_at").isNotNull()).count() == 0
    assert back.drop("id", "loaded_at").exceptAll(
        base.unionByName(base).select(*[c for c in back.columns if c not in ("id", "loaded_at")])).count() == 0


def test_clustered_layout_prunes_partitions_and_buckets(spark):
    tx = loaded_transactions(spark, tables_dir("sf0.001"))
    table = layout.write_clustered(tx, new_run_dir(spark, "test-layout"), buckets=4)
    back = layout.read_clustered(spark, table)
    assert back.count() == tx.count()
    account = tx.select("name_orig").first()[0]
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        lookup = layout.account_transactions(spark, table, account).where(F.col("type") == "PAYMENT")
        plan = lookup._jdf.queryExecution().executedPlan().toString()
        assert "SelectedBucketsCount: 1 out of 4" in plan
        assert "PartitionFilters: [isnotnull(type" in plan
    finally:
        spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "true")


def test_layout_skips_most_row_groups_for_fraud_and_tier(spark):
    path = new_run_dir(spark, "test-groups")
    layout.write_clustered(loaded_transactions(spark, tables_dir("sf0.1")), path, buckets=2, row_group_bytes=100_000)
    files = [pq.ParquetFile(f) for f in glob.glob(f"{path.removeprefix('file:')}/type=TRANSFER/*.parquet")]
    groups = [f.metadata.row_group(k) for f in files for k in range(f.num_row_groups)]
    column = lambda g, name: next(g.column(c) for c in range(g.num_columns) if g.column(c).path_in_schema == name)
    fraud = [g for g in groups if column(g, "is_fraud").statistics.max]
    high = [g for g in groups if column(g, "risk_tier").statistics.min <= "HIGH"]
    assert len(groups) > 10 and 0 < len(fraud) < len(groups) / 2 and 0 < len(high) < len(groups)


def test_buckets_follow_the_number_of_rows():
    assert [layout.bucket_number(n) for n in (0, 7_000_000, 8_000_000, 100_000_000, 10**13)] == [8, 8, 16, 128, 65_536]


def test_reports_share_one_stored_load_per_extract(spark):
    first = loaded_transactions(spark, tables_dir("sf0.001"))
    second = loaded_transactions(spark, tables_dir("sf0.001"))
    assert first.inputFiles() == second.inputFiles()
    assert all("transactions-by-extract" in f for f in first.inputFiles())
    fresh = lines.transactions(raw_lines(spark, tables_dir("sf0.001")))
    assert first.exceptAll(fresh).count() == 0 and fresh.exceptAll(first).count() == 0


def test_create_tables_if_absent_keeps_data(spark):
    from ledgerwatch.plans.catalog import create_tables
    location = new_run_dir(spark, "test-catalog")
    names = create_tables(spark, location, database="lw_test")
    assert names == ["lw_test.transactions", "lw_test.audit_log"]
    row = loaded_transactions(spark, tables_dir("sf0.001")).limit(1) \
        .withColumn("id", F.lit(1).cast("long")).withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    row.select(*[f.name for f in schema.TRANSACTIONS.fields]).write.insertInto("lw_test.transactions")
    create_tables(spark, location, database="lw_test")
    assert spark.table("lw_test.transactions").count() == 1
    assert spark.table("lw_test.audit_log").columns == [f.name for f in schema.AUDIT_LOG.fields]


def test_views_show_a_second_load(spark, tmp_path):
    paths = TablePaths(str(tmp_path / "load"))
    raw = raw_lines(spark, tables_dir("sf0.001"))
    rows = load_extract(spark, raw, paths).rows_loaded
    read_transactions(spark, paths).createOrReplaceTempView("loaded_lines")
    publish_kpi_views(spark, "loaded_lines")
    load_extract(spark, raw, paths)
    assert spark.table("vw_executive_summary").first()["total_transactions"] == 2 * rows


def test_broken_off_load_is_undone(spark):
    paths = TablePaths(new_run_dir(spark, "test-rollback"))

    def refuse(counts):
        raise RuntimeError(f"{counts['rows']} rows")

    with pytest.raises(RuntimeError, match="1 rows"):
        load_extract(spark, raw_frame(spark, [line(1)]), paths, accept=refuse)
    assert read_transactions(spark, paths).count() == 0
    load_extract(spark, raw_frame(spark, [line(2)]), paths)
    with pytest.raises(RuntimeError):
        load_extract(spark, raw_frame(spark, [line(3), line(4, amount="0")]), paths, accept=refuse)
    assert [r["source_row"] for r in read_transactions(spark, paths).collect()] == [2]
    assert load_extract(spark, raw_frame(spark, [line(3)]), paths).table_rows == 2
    ids = [r["id"] for r in read_transactions(spark, paths).collect()]
    assert len(ids) == len(set(ids)) == 2


def test_catalog_views_and_readers_agree_after_a_broken_off_load(spark):
    paths = TablePaths(new_run_dir(spark, "test-views"))
    first, second, third = (raw_frame(spark, [line(k), line(k + 10)]) for k in (1, 2, 3))
    load_extract(spark, first, paths)
    table = create_loads_table(spark, "loads_with_a_gap", paths)
    publish_kpi_views(spark, table)

    def refuse(counts):
        raise RuntimeError

    with pytest.raises(RuntimeError):
        load_extract(spark, second, paths, accept=refuse, table=table)
    load_extract(spark, third, paths, table=table)
    load_extract(spark, raw_frame(spark, [line(4, amount="0")]), paths, table=table)
    assert spark.table("vw_executive_summary").first()["total_transactions"] == 4 == read_transactions(spark, paths).count()
    shown = spark.table(table).select("id", "source_row")
    assert shown.exceptAll(read_transactions(spark, paths).select("id", "source_row")).isEmpty()


def test_loads_at_once_keep_all_rows_and_give_unique_ids(spark):
    paths = TablePaths(new_run_dir(spark, "test-two-loads"))
    both_written = threading.Barrier(4)
    with ThreadPoolExecutor(4) as pool:
        loads = [pool.submit(load_extract, spark, raw_frame(spark, [line(10 * k + i) for i in range(5)]), paths,
                             accept=lambda counts: both_written.wait(60)) for k in range(4)]
        assert [x.result().rows_loaded for x in loads] == [5] * 4
    rows = read_transactions(spark, paths).collect()
    assert len({r["id"] for r in rows}) == len({r["source_row"] for r in rows}) == len(rows) == 20


def test_each_file_is_a_load_and_the_one_that_breaks_off_is_undone(spark):
    paths = TablePaths(new_run_dir(spark, "test-files"))
    raw = raw_frame(spark, [line(k) for k in range(1, 7)] + [line(7, amount="0")])
    raw = raw.withColumn("file_name", F.concat(F.lit("f"), F.col("source_row") % 3))
    seen = []

    def refuse_last(name, counts):
        seen.append((name, counts["rows"], counts["stopped"]))
        if name == "f2":
            raise RuntimeError(name)

    with pytest.raises(RuntimeError, match="f2"):
        load_files(spark, raw, paths, accept=refuse_last)
    assert seen == [("f0", 2, 0), ("f1", 2, 1), ("f2", 2, 0)]
    assert sorted(r["source_row"] for r in read_transactions(spark, paths).collect()) == [1, 3, 4, 6]
    assert load_files(spark, raw.where("file_name = 'f2'"), paths) == 1
    table = read_transactions(spark, paths)
    assert table.count() == table.select("id").distinct().count() == 6
    assert read_quarantine(spark, paths).count() == 1


def test_lines_are_written_without_a_sort_and_in_compiled_code(spark, monkeypatch):
    held, write = [], DataFrameWriter.parquet

    def spy(writer, path, *args, **kwargs):
        if "/loads/" in path:
            held.append({name: spark.conf.get(name, None) for name in LINE_WRITES})
        return write(writer, path, *args, **kwargs)

    before = {name: spark.conf.get(name, None) for name in LINE_WRITES}
    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    load_extract(spark, raw_frame(spark, [line(1)]), TablePaths(new_run_dir(spark, "test-settings")))
    assert held == [LINE_WRITES]
    assert {name: spark.conf.get(name, None) for name in LINE_WRITES} == before


def test_a_task_holds_a_file_open_for_each_outcome(spark):
    paths = TablePaths(new_run_dir(spark, "test-outcomes"))
    load_extract(spark, raw_frame(spark, [line(1), line(2, amount="0"), line(3, step="")]), paths)
    outcomes = spark.read.parquet(paths.loads).select("outcome").distinct().count()
    # Spark starts to sort, in memory, once as many files are open as it may hold.
    assert outcomes == 3 < int(LINE_WRITES["spark.sql.maxConcurrentOutputFileWriters"])
