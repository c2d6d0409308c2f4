"""Alerts for investigators: unusual behaviour of single senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.config import DEFAULT_TIERS, OUTFLOW_TYPES, TierRules
from ledgerwatch.functions.numeric import exact_mean
from ledgerwatch.operators.kpis import simulated_day


def high_risk_alert_context(tx: DataFrame) -> DataFrame:
    """Each HIGH-tier transaction with what its sender had done at earlier steps.

    The history comes from one row per sender and step, and from the first step
    of each pair of sender and receiver, not from pairs of transactions. Rows of
    the same step do not count, as their order is unknown.
    """
    earlier = (Window.partitionBy("name_orig").orderBy("step")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_step = tx.groupBy("name_orig", "step").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total"), F.max("amount").alias("largest"))
    history = per_step.select(
        "name_orig", "step",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("prior_txns"),
        F.sum("total").over(earlier).alias("prior_total"),
        F.max("largest").over(earlier).alias("prior_max_amount"),
        F.max("step").over(earlier).alias("last_step"))
    receivers = tx.groupBy("name_orig", "name_dest").agg(F.min("step").alias("first_step"))
    return (tx.where(F.col("risk_tier") == "HIGH")
            .join(history, ["name_orig", "step"]).join(receivers, ["name_orig", "name_dest"])
            .select("source_row", "step", "type", "amount", "name_orig", "name_dest", "prior_txns",
                    exact_mean(F.col("prior_total"), F.col("prior_txns")).alias("prior_avg_amount"),
                    "prior_max_amount", (F.col("step") - F.col("last_step")).alias("steps_since_last"),
                    (F.col("first_step") < F.col("step")).alias("known_receiver")))


def split_amount_alerts(records: DataFrame, rules: TierRules = DEFAULT_TIERS) -> DataFrame:
    """Senders whose transfers and cash-outs of a day pass the HIGH-tier amount only together.

    `records` holds each source record once, so a re-sent line is no second part.
    """
    parts = records.where(F.col("type").isin(*OUTFLOW_TYPES) & (F.col("amount") <= F.lit(rules.high_amount)))
    return (parts.groupBy(F.col("name_orig").alias("account_id"), simulated_day().alias("simulated_day")).agg(
        F.count(F.lit(1)).alias("parts"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.max("amount").alias("largest_part"),
        F.count_distinct("name_dest").alias("receivers"),
        F.count_if("is_fraud").alias("fraud_parts"))
        .where((F.col("parts") > 1) & (F.col("total_amount") > F.lit(rules.high_amount))))
