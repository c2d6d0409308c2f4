"""KPI snapshots are served until older than the time-to-live or a forced refresh."""

from __future__ import annotations

import datetime as dt
import re

from conftest import tables_dir

from ledgerwatch.operators import kpis
from ledgerwatch.plans.reporting import loaded_transactions
from ledgerwatch.plans.snapshots import KPI_NAMES, compute_kpis, read_snapshot, refresh_kpis
from ledgerwatch.session import new_run_dir


def stamps(status):
    return {r["kpi_name"]: r["computed_at"] for r in status.collect()}


def test_ttl_and_force(spark):
    tx = loaded_transactions(spark, tables_dir("sf0.001"))
    root = new_run_dir(spark, "test-snapshots")
    t0 = dt.datetime(2026, 5, 1, 12, 0, 0)
    first = stamps(refresh_kpis(spark, tx, root, t0))
    assert set(first) == set(KPI_NAMES) and set(first.values()) == {t0}
    fresh = stamps(refresh_kpis(spark, tx, root, t0 + dt.timedelta(seconds=300)))
    assert set(fresh.values()) == {t0}
    stale = stamps(refresh_kpis(spark, tx, root, t0 + dt.timedelta(seconds=301)))
    assert set(stale.values()) == {t0 + dt.timedelta(seconds=301)}
    forced = stamps(refresh_kpis(spark, tx, root, t0 + dt.timedelta(seconds=302), force=True))
    assert set(forced.values()) == {t0 + dt.timedelta(seconds=302)}
    stored = read_snapshot(spark, root, "fraud_by_type")
    assert stored.count() == 5 and "computed_at" in stored.columns


def test_empty_kpis_keep_their_time(spark, tmp_path):
    empty = loaded_transactions(spark, tables_dir("sf0.001")).limit(0)
    first, later = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 1, 0, 2)
    refresh_kpis(spark, empty, str(tmp_path), first)
    assert {r.computed_at for r in refresh_kpis(spark, empty, str(tmp_path), later).collect()} == {first}


def test_stored_kpis_equal_those_computed_one_by_one(spark):
    tx = loaded_transactions(spark, tables_dir("odd"))
    found = compute_kpis(spark, tx, f"{new_run_dir(spark, 'test-totals')}/totals")
    empty = compute_kpis(spark, tx.limit(0), f"{new_run_dir(spark, 'test-totals')}/totals")
    for name in KPI_NAMES:
        for got, source in ((found[name], tx), (empty[name], tx.limit(0))):
            assert list(map(tuple, got.collect())) == list(map(tuple, getattr(kpis, name)(source).collect())), name
        assert found[name].schema.simpleString() == getattr(kpis, name)(tx).schema.simpleString()


def test_senders_are_counted_once_and_kept_without_sums(spark):
    # Made-up transactions: C1 sends on two days, C2 twice on one.
    rows = [("C1", 1, "PAYMENT", "LOW"), ("C1", 30, "TRANSFER", "HIGH"), ("C2", 30, "PAYMENT", None), ("C2", 31, "PAYMENT", "LOW")]
    tx = spark.createDataFrame(rows, "name_orig string, step int, type string, risk_tier string").selectExpr(
        "*", "cast(step as decimal(18,2)) amount", "step = 30 is_fraud", "false is_flagged_fraud",
        "cast(1 as decimal(18,2)) balance_orig_before", "cast(0 as decimal(18,2)) balance_orig_after")
    totals = kpis.grouped_totals(tx)
    found = {(r["by"], r["type"] or r["risk_tier"] or r["simulated_day"]): (r["rows"], int(r["volume"]), r["fraud"], r["senders"]) for r in totals.collect()}
    assert found == {("all", None): (4, 92, 2, 2), ("simulated_day", 1): (1, 1, 0, 1), ("simulated_day", 2): (3, 91, 2, 2),
                     ("type", "PAYMENT"): (3, 62, 1, None), ("type", "TRANSFER"): (1, 30, 1, None),
                     ("risk_tier", "LOW"): (2, 32, 0, None), ("risk_tier", "HIGH"): (1, 30, 1, None), ("risk_tier", None): (1, 30, 1, None)}
    # A scan task keeps an entry for each of its senders, which must stay small.
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[[^\]]*name_orig[^\]]*\], functions=\[[^\n]*sum", plan)
