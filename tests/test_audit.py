"""Audited changes: images, JSON, and the ordering of analyst change requests."""

from __future__ import annotations

import datetime as dt
import json
import threading
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from conftest import tables_dir
from pyspark.sql import Window
from pyspark.sql import functions as F
from rows import line, raw_frame

from ledgerwatch.operators import audit
from ledgerwatch.plans import dashboard, mutations
from ledgerwatch.plans.load import TablePaths, load_extract
from ledgerwatch.plans.mutations import VersionedTable
from ledgerwatch.session import new_run_dir

NOW = dt.datetime(2024, 1, 1)
COLS = ("id long, source_row long, amount decimal(18,2), is_fraud boolean, "
        "is_flagged_fraud boolean, risk_tier string, balance_delta decimal(18,2), "
        "loaded_at timestamp_ntz")


def table(spark):
    rows = [(1, 10, Decimal("5.00"), False, False, "LOW", Decimal("5.00"), dt.datetime(2026, 1, 1, 0, 0, 0, 123456)),
            (2, 11, Decimal("7.00"), True, True, "HIGH", None, None),
            (3, 11, Decimal("7.00"), True, True, "HIGH", None, None),
            (4, None, Decimal("9.00"), False, False, "LOW", Decimal("1.00"), None)]
    return spark.createDataFrame(rows, COLS)


def test_update_logs_new_image_even_without_change(spark):
    t = table(spark)
    new, entries = audit.audited_update(t, F.col("source_row") == 11,
                                        {"is_flagged_fraud": F.lit(True)}, NOW, "tester")
    assert entries.count() == 2
    rows = audit.to_audit_rows(entries, 1).collect()
    assert all(r["old_data"] is None and r["operation"] == "UPDATE" for r in rows)
    image = json.loads(rows[0]["new_data"])
    assert set(image) == set(t.columns) and image["balance_delta"] is None
    assert new.count() == 4


def test_delete_logs_old_image_and_null_condition_keeps_row(spark):
    t = table(spark)
    new, entries = audit.audited_delete(t, F.col("source_row") % 2 == 0, NOW, "tester")
    assert sorted(r["id"] for r in new.collect()) == [2, 3, 4]  # NULL condition keeps row 4
    rows = audit.to_audit_rows(entries, 100).collect()
    assert len(rows) == 1 and rows[0]["audit_id"] >= 100
    image = json.loads(rows[0]["old_data"])
    assert rows[0]["new_data"] is None
    assert image["loaded_at"] == "2026-01-01T00:00:00.123456"


def requests(spark, rows):
    return spark.createDataFrame(rows, "change_id long, source_row long, action string, "
                                       "new_is_fraud boolean, new_is_flagged_fraud boolean, "
                                       "new_amount decimal(18,2), requested_at timestamp_ntz").selectExpr(
        "*", "IF(change_id = 4, 'ann', NULL) AS requested_by")


def test_change_requests_apply_in_order(spark):
    t = table(spark)

    def at(hour):
        return dt.datetime(2026, 4, 1, hour)

    reqs = requests(spark, [
        (1, 10, "UPDATE", True, None, None, at(1)),
        (2, 10, "UPDATE", None, None, Decimal("6.00"), at(2)),
        (3, 10, "UPDATE", False, None, None, at(3)),
        (4, 11, "DELETE", None, None, None, at(1)),
        (5, 11, "UPDATE", None, False, None, at(2)),     # after the delete: nothing
        (6, 99, "UPDATE", True, None, None, at(1)),      # unknown record
        (7, None, "DELETE", None, None, None, at(1)),    # no target
        (7, None, "DELETE", None, None, None, at(1)),    # retried copy
    ])
    planned = audit.plan_requests(t, reqs)
    outcome = {r["change_id"]: r["outcome"] for r in planned.collect()}
    assert outcome == {1: "applied", 2: "applied", 3: "applied", 4: "applied",
                       5: "already_deleted", 6: "unknown_row", 7: "no_target"}
    entries = {(r["change_id"], r["image"]["id"]): r for r in audit.correction_entries(t, planned).collect()}
    assert entries[(2, 1)]["image"]["is_fraud"] is True
    assert entries[(2, 1)]["image"]["amount"] == Decimal("6.00")
    assert entries[(3, 1)]["image"]["is_fraud"] is False
    assert {k for k in entries if k[0] == 4} == {(4, 2), (4, 3)}  # one entry per copy
    me = spark.sql("SELECT current_user()").first()[0]
    activity = audit.activity_by_user(audit.correction_entries(t, planned))
    assert {tuple(r) for r in activity.collect()} == {("ann", 0, 2, 1, 1), (me, 3, 0, 3, 1)}
    final = {r["id"]: r for r in audit.corrected_table(t, planned).collect()}
    assert set(final) == {1, 4}
    assert (final[1]["is_fraud"], final[1]["amount"], final[1]["risk_tier"]) == (False, Decimal("6.00"), "LOW")


def test_running_values_across_segments_match_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = 1 if i % 4 else rng.randint(2, 6)   # record 1 gets three quarters of all rows
        value = rng.choice([None, None, 1, 2, 3])
        rows.append((key, dt.datetime(2026, 4, 1) + dt.timedelta(minutes=rng.randint(0, 50)), i, value))
    df = spark.createDataFrame(rows, "k long, at timestamp_ntz, id long, v int")
    got = {r["id"]: r["v_run"]
           for r in audit.running_last(df, "k", ["at", "id"], ["v"], segments=8).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        last = None
        for _, _, i, v in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            last = v if v is not None else last
            want[i] = last
    assert got == want


def test_running_values_of_many_requests_match_a_plain_window(spark):
    # A third of all requests hit one record.
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.pmod(F.xxhash64("id"), F.lit(50_000))).alias("k"), F.xxhash64("id").alias("t"), "id",
        F.when(F.col("id") % 5 == 0, F.col("id")).alias("v"))
    plain = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.withColumn("v_run", F.last("v", ignorenulls=True).over(plain)).select("id", "v_run")
    got = audit.running_last(rows, "k", ["t", "id"], ["v"]).select("id", "v_run")
    assert got.count() == 400_000
    assert got.exceptAll(want).count() == 0


def test_log_holds_both_changes_with_one_image_each(spark):
    log = mutations.audit_log_append(spark, tables_dir("sf0.001")).collect()
    assert len({r.audit_id for r in log}) == len(log)
    assert {r.operation for r in log} == {"UPDATE", "DELETE"}
    assert all((r.old_data is None) == (r.operation == "UPDATE") != (r.new_data is None) for r in log)


def test_dashboard_refresh_counts_every_dataset(spark):
    got = dashboard.fraud_dashboard_refresh(spark, tables_dir("sf0.001")).collect()
    assert len(got) == 7 and all(r.row_count > 0 for r in got)


def test_changes_and_loads_at_once_all_stay(spark):
    """Two corrections and a load start before any of them commits."""
    paths, store = TablePaths(new_run_dir(spark, "test-at-once")), VersionedTable(new_run_dir(spark, "test-at-once"))
    load_extract(spark, raw_frame(spark, [line(k) for k in range(1, 5)]), paths)
    store.create(spark, paths)
    started = threading.Barrier(3)

    def change(row, operation):
        tries = []

        def build(tx):
            tries.append(1)
            if len(tries) == 1:
                started.wait(60)
            rows, entries = operation(tx, F.col("source_row") == row)
            return mutations.Change(entries, rows)
        store.change(spark, build)
        return len(tries)

    with ThreadPoolExecutor(3) as pool:
        tries = [pool.submit(change, 1, lambda tx, c: audit.audited_update(tx, c, {"is_flagged_fraud": F.lit(True)}, NOW, "a")),
                 pool.submit(change, 2, lambda tx, c: audit.audited_delete(tx, c, NOW, "b"))]
        pool.submit(load_extract, spark, raw_frame(spark, [line(9)]), paths, accept=lambda counts: started.wait(60)).result()
        assert sorted(t.result() for t in tries) == [1, 2]
    table = {r.source_row: r.is_flagged_fraud for r in store.table(spark).collect()}
    assert table == {1: True, 3: False, 4: False, 9: False}
    log = store.audit_log(spark).collect()
    assert sorted(r.changed_by for r in log) == ["a", "b"] and len({r.audit_id for r in log}) == 2
