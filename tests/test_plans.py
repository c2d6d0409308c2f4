"""Physical plans: pruning, pushdown, partial aggregation and no Python in hot paths."""

from __future__ import annotations

import re

import pytest
from conftest import tables_dir
from ledgerwatch.plans import reporting


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_scans_prune_columns_and_stay_in_the_jvm(spark):
    text = plan(reporting.hourly_fraud_profile(spark, tables_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "ReadSchema" in text and "file_name" not in text.split("ReadSchema")[1].split("\n")[0]


def test_suspicious_accounts_is_a_bounded_top_k(spark):
    text = (reporting.suspicious_accounts(spark, tables_dir("sf0.001"))._jdf.queryExecution()
            .sparkPlan().toString())
    assert "TakeOrderedAndProject" in text


RULE_FIELDS = {"amount", "type", "nameOrig", "nameDest"}


@pytest.mark.parametrize(("query", "fields"), [
    ("balance_delta", {"source_row", "oldbalanceOrg", "newbalanceOrig"}), ("balance_drained", {"source_row", "oldbalanceOrg", "newbalanceOrig"}),
    ("transaction_risk_tier", {"source_row", "oldbalanceOrg", "newbalanceOrig"}), ("quality_report", set())])
def test_line_queries_read_only_the_fields_they_need(spark, query, fields):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    text = plan(getattr(reporting, query)(spark, tables_dir("sf0.001")))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert set(re.findall(r"(\w+):", text.split("ReadSchema: struct<")[1].split(">")[0])) == RULE_FIELDS | fields


def test_filters_reach_the_scan(spark):
    from pyspark.sql import functions as F
    df = reporting.loaded_transactions(spark, tables_dir("sf0.001")).where(F.col("source_row") > 5)
    assert "PushedFilters: [IsNotNull(source_row), GreaterThan(source_row,5)]" in plan(df)
