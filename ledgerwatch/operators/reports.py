"""Display-ready datasets for the fraud dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kpi_cards(summary: DataFrame) -> DataFrame:
    """Four labelled headline values from the executive summary.

    Counts get comma thousands separators, volume is '$' and whole units
    (rounded half to even), the fraud rate keeps exactly four decimals and '%'.
    """
    cards = summary.select(
        F.format_number(F.col("total_transactions"), 0).alias("transactions"),
        F.concat(F.lit("$"), F.format_number(F.col("total_volume"), 0)).alias("volume"),
        F.concat(F.col("fraud_rate_pct").cast("decimal(8,4)").cast("string"), F.lit("%"))
        .alias("fraud_rate"),
        F.format_number(F.col("high_risk_count"), 0).alias("high_risk"))
    return cards.selectExpr(
        "stack(4, 'transactions', transactions, 'volume', volume, "
        "'fraud_rate', fraud_rate, 'high_risk', high_risk) AS (card, value)")


def suspicious_accounts_report(top: DataFrame) -> DataFrame:
    """The analyst table: six columns of the top suspicious accounts, order kept."""
    return top.select(
        F.col("account_id").alias("account"),
        F.col("total_transactions").alias("transactions"),
        F.col("fraud_count").alias("frauds"),
        F.col("personal_fraud_rate_pct").alias("fraud_rate_pct"),
        "total_volume", "max_fraud_amount")
