"""How well rules catch labelled fraud: detector back-test and threshold sweep.

Both are a single aggregate over the transactions producing all counts at
once, then reshaped into rows with `stack`; no join and one scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import OUTFLOW_TYPES
from ledgerwatch.functions.numeric import pct

# Amount thresholds swept for the transfer/cash-out rule, in currency units.
SWEEP_THRESHOLDS: tuple[int, ...] = (10000, 50000, 100000, 200000, 500000, 1000000)

DETECTORS = {
    "flagged": lambda: F.col("is_flagged_fraud"),
    "tier_high": lambda: F.col("risk_tier") == "HIGH",
    "tier_high_or_medium": lambda: F.col("risk_tier").isin("HIGH", "MEDIUM"),
}


def detector_backtest(tx: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of the legacy flag and the tiers."""
    truth = F.coalesce(F.col("is_fraud"), F.lit(False))
    aggs = []
    for name, verdict in DETECTORS.items():
        v = F.coalesce(verdict(), F.lit(False))
        aggs += [F.count_if(v & truth).alias(f"{name}_tp"), F.count_if(v & ~truth).alias(f"{name}_fp"),
                 F.count_if(~v & truth).alias(f"{name}_fn"), F.count_if(~v & ~truth).alias(f"{name}_tn")]
    wide = tx.agg(*aggs)
    parts = ", ".join(f"'{n}', {n}_tp, {n}_fp, {n}_fn, {n}_tn" for n in DETECTORS)
    long = wide.selectExpr(f"stack({len(DETECTORS)}, {parts}) AS (detector, tp, fp, fn, tn)")
    return long.select(
        "detector", "tp", "fp", "fn", "tn",
        pct(F.col("tp"), F.col("tp") + F.col("fp"), 2, 5).alias("precision_pct"),
        pct(F.col("tp"), F.col("tp") + F.col("fn"), 2, 5).alias("recall_pct"))


def amount_threshold_sweep(tx: DataFrame,
                           thresholds: tuple[int, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Precision and recall of 'TRANSFER or CASH_OUT with amount > t' for each t."""
    outflow = F.coalesce(F.col("type").isin(*OUTFLOW_TYPES), F.lit(False))
    fraud = F.coalesce(F.col("is_fraud"), F.lit(False))
    aggs = [F.count_if(fraud).alias("frauds")]
    for i, t in enumerate(thresholds):
        hit = outflow & (F.col("amount") > F.lit(Decimal(t)))
        aggs += [F.count_if(hit).alias(f"f{i}"), F.count_if(hit & fraud).alias(f"t{i}")]
    wide = tx.agg(*aggs)
    parts = ", ".join(f"CAST({t} AS DECIMAL(18,2)), f{i}, t{i}" for i, t in enumerate(thresholds))
    long = wide.selectExpr("frauds", f"stack({len(thresholds)}, {parts}) AS (threshold, flagged, tp)")
    return long.select(
        "threshold", "flagged", "tp",
        pct(F.col("tp"), F.col("flagged"), 2, 5).alias("precision_pct"),
        pct(F.col("tp"), F.col("frauds"), 2, 5).alias("recall_pct"))
