"""KPI and score edge cases: empty input, thresholds, rounding, days, ties, capped scores."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType)

from ledgerwatch.operators import kpis

TX = StructType([
    StructField("source_row", LongType()), StructField("step", IntegerType()),
    StructField("type", StringType()), StructField("amount", DecimalType(18, 2)),
    StructField("name_orig", StringType()), StructField("balance_orig_before", DecimalType(18, 2)),
    StructField("balance_orig_after", DecimalType(18, 2)), StructField("name_dest", StringType()),
    StructField("is_fraud", BooleanType()), StructField("is_flagged_fraud", BooleanType()),
    StructField("risk_tier", StringType())])


def tx(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(source_row=i, step=1, type="PAYMENT", amount=Decimal("1.00"), name_orig="C1",
                    balance_orig_before=None, balance_orig_after=None, name_dest="M1",
                    is_fraud=False, is_flagged_fraud=False, risk_tier="LOW")
        base.update(r)
        full.append(tuple(base[f.name] for f in TX.fields))
    return spark.createDataFrame(full, TX)


def test_empty_table_summary_and_views(spark):
    empty = tx(spark, [])
    row = kpis.executive_summary(empty).collect()
    assert len(row) == 1
    r = row[0]
    assert r["total_transactions"] == 0 and r["unique_senders"] == 0
    assert all(r[c] is None for c in ("total_volume", "total_fraud_cases", "fraud_rate_pct",
                                      "total_flagged", "detection_recall_pct", "high_risk_count",
                                      "avg_transaction_amount"))
    for view in (kpis.fraud_by_type, kpis.volume_trend, kpis.risk_distribution,
                 kpis.balance_drain_analysis, kpis.suspicious_accounts):
        assert view(empty).count() == 0


def test_recall_null_without_fraud(spark):
    assert kpis.executive_summary(tx(spark, [{}])).collect()[0]["detection_recall_pct"] is None


def test_simulated_days(spark):
    got = kpis.volume_trend(tx(spark, [{"step": s} for s in (1, 23, 24, 47, 96, 0)])).collect()
    assert [(r["simulated_day"], r["daily_transactions"]) for r in got] == [(1, 3), (2, 2), (5, 1)]


def test_share_rounds_exactly(spark):
    rows = [{"type": "TRANSFER"}] * 23 + [{"type": "PAYMENT"}] * 137
    got = {r["transaction_type"]: r["pct_of_total_txns"]
           for r in kpis.fraud_by_type(tx(spark, rows)).collect()}
    assert got["TRANSFER"] == Decimal("14.38")


def test_mean_is_rounded_once(spark):
    rows = [{"amount": Decimal("1.01")}] * 10000 + [{"amount": Decimal("1.00")}] * 10001
    got = kpis.executive_summary(tx(spark, rows)).collect()[0]["avg_transaction_amount"]
    assert got == Decimal("1.00")


def test_suspicious_accounts_fraud_rows_only_and_ties(spark):
    rows = [{"name_orig": "A", "is_fraud": i == 0} for i in range(10)]
    rows += [{"name_orig": f"T{i:02d}", "is_fraud": True} for i in range(21)]
    got = kpis.suspicious_accounts(tx(spark, rows)).collect()
    assert len(got) == 20
    a = [r for r in got if r["account_id"] == "A"][0]
    assert a["total_transactions"] == 1 and a["personal_fraud_rate_pct"] == Decimal("100.00")
    assert [r["account_id"] for r in got][-1] == "T18"  # ties broken by account name


def test_tier_share_leaves_out_null_tiers(spark):
    got = {r["risk_tier"]: r["pct_of_total"] for r in kpis.risk_distribution(
        tx(spark, [{"risk_tier": "HIGH"}, {"risk_tier": "LOW"}, {"risk_tier": None}])).collect()}
    assert got == {"HIGH": Decimal("50.00"), "LOW": Decimal("50.00")}


def test_drain_fraud_null_without_drains(spark):
    rows = [{"type": "CASH_IN", "balance_orig_before": Decimal("5"), "balance_orig_after": Decimal("6")},
            {"type": "DEBIT", "balance_orig_before": Decimal("5"), "balance_orig_after": Decimal("0")}]
    got = {r["type"]: r["confirmed_fraud_drains"]
           for r in kpis.balance_drain_analysis(tx(spark, rows)).collect()}
    assert got == {"CASH_IN": None, "DEBIT": 0}


# (amounts sent, fraud, drain, score, level)
SCORE_CASES = [
    (["50000.00"] * 3, False, False, 0, "LOW"),
    (["50000.00", "50000.00", "50000.01"], False, False, 5, "LOW"),
    (["200000.00"] * 3, False, False, 5, "LOW"),
    (["10.00"] * 2, False, True, 40, "MEDIUM"),
    (["250000.00"] * 3, True, False, 65, "MEDIUM"),
    (["250000.00"], True, False, 75, "HIGH"),
    (["250000.00"], True, True, 100, "HIGH"),
]
