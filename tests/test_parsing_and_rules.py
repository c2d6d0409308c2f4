"""Typing of extract text, the three quality rules, refusals, tier and derived columns."""

from __future__ import annotations

from decimal import Decimal

from rows import line, raw_frame

from ledgerwatch.operators import lines, quality


def _by_row(df):
    return {r["source_row"]: r for r in df.collect()}


def test_missing_tokens_and_number_forms(spark):
    rows = [line(1, amount="1234.5"), line(2, amount="1234"), line(3, amount="NA"),
            line(4, amount="NaN"), line(5, amount=""), line(6, amount=None),
            line(7, amount="1234.565"), line(8, amount="abc"), line(9, amount="0.0"),
            line(10, amount="-5"), line(11, amount="1e5")]
    got = _by_row(lines.parse_lines(raw_frame(spark, rows)))
    assert got[1]["amount"] == Decimal("1234.50")
    assert got[2]["amount"] == Decimal("1234.00")
    assert all(got[i]["amount"] is None for i in (3, 4, 5, 6, 8, 11))
    assert got[7]["amount"] == Decimal("1234.57")  # half away from zero
    assert got[9]["amount"] == Decimal("0.00")
    assert got[10]["amount"] == Decimal("-5.00")


def test_rules_apply_in_order_and_charge_first_failure(spark):
    rows = [line(1), line(2, amount="0", type_="REFUND"), line(3, type_="transfer"),
            line(4, type_="PAYMENT "), line(5, type_=None), line(6, name_orig="NA"),
            line(7, name_dest=""), line(8, amount="-1", name_orig=None),
            line(9, type_="NA"), line(10, type_=" DEBIT")]
    got = {r["source_row"]: r["reject_reason"]
           for r in quality.validate(raw_frame(spark, rows)).collect()}
    assert got == {1: None, 2: "amount", 3: "type", 4: "type", 5: "type", 6: "account",
                   7: "account", 8: "amount", 9: "type", 10: "type"}


def test_schema_refusals(spark):
    fifty = "C" + "Ñ" * 49          # exactly 50 characters, one of them non-ASCII
    rows = [line(1, name_orig=fifty), line(2, name_orig=fifty + "7"), line(3, step=None),
            line(4, fraud="NA"), line(5, nd="12345678901234567.00"),
            line(6, step="1.5", name_dest="D" * 51), line(7, amount="99999999999999999"),
            line(8, amount="9" * 40), line(9, amount="-" + "9" * 40)]
    got = {}
    for r in quality.schema_violations(raw_frame(spark, rows)).collect():
        got.setdefault(r["source_row"], []).append(r["violation"])
    assert got == {2: ["name_orig_length"], 3: ["step_missing"], 4: ["label_missing"],
                   5: ["money_overflow"], 6: ["step_missing", "name_dest_length"],
                   7: ["money_overflow"], 8: ["money_overflow"]}


# Tier edge cases: (type, amount, before, after, tier, delta, drained)
TIER_CASES = [
    ("TRANSFER", "200000.01", "500000.00", "299999.99", "HIGH", "200000.01", False),
    ("TRANSFER", "200000.00", "500000.00", "300000.00", "MEDIUM", "200000.00", False),
    ("CASH_OUT", "10.00", "10.00", "0.00", "HIGH", "10.00", True),
    ("CASH_OUT", "10.00", "0.00", "0.00", "LOW", "0.00", False),
    ("CASH_OUT", "50000.00", "90000.00", "40000.00", "LOW", "50000.00", False),
    ("CASH_OUT", "50000.01", "90000.00", "39999.99", "MEDIUM", "50000.01", False),
    ("PAYMENT", "100000.00", "100000.00", "0.00", "LOW", "100000.00", True),
    ("CASH_IN", "100000.01", "0.00", "100000.01", "MEDIUM", "-100000.01", False),
    ("DEBIT", "900000.00", "900000.00", "0.00", "MEDIUM", "900000.00", True),
    ("TRANSFER", "60000.00", None, "0.00", "MEDIUM", None, None),
]


def test_tier_delta_and_drain_edges(spark):
    rows = [line(i, type_=t, amount=a, ob=b, nb=n) for i, (t, a, b, n, *_ ) in enumerate(TIER_CASES)]
    from ledgerwatch.functions.rules import is_drained
    canon = lines.canonical_columns(raw_frame(spark, rows))
    got = _by_row(canon.withColumn("drained", is_drained()))
    for i, (_, _, _, _, tier, delta, drained) in enumerate(TIER_CASES):
        assert got[i]["risk_tier"] == tier, i
        assert got[i]["balance_delta"] == (Decimal(delta) if delta else None), i
        assert got[i]["drained"] == drained, i


def test_flags_are_nonzero_and_null_when_missing(spark):
    rows = [line(1, fraud="0", flagged="1"), line(2, fraud="2", flagged="NA"),
            line(3, fraud=None, flagged="0")]
    parsed = lines.parse_lines(raw_frame(spark, rows))
    from pyspark.sql import functions as F
    got = _by_row(parsed.select("source_row", (F.col("isFraud") != 0).alias("f"),
                                (F.col("isFlaggedFraud") != 0).alias("g")))
    assert (got[1]["f"], got[1]["g"]) == (False, True)
    assert (got[2]["f"], got[2]["g"]) == (True, None)
    assert (got[3]["f"], got[3]["g"]) == (None, False)


def test_valid_plus_rejected_is_input(spark):
    from conftest import tables_dir
    from ledgerwatch.sources.tables import raw_lines
    raw = raw_lines(spark, tables_dir("odd"))
    valid, rejected = quality.split_valid(raw)
    assert valid.count() + rejected.count() == raw.count()
