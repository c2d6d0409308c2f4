"""The fraud KPIs over the transactions table.

Each KPI is a single- or no-key aggregate. Spark runs them as a partial
aggregate inside each scan task and a final aggregate after one shuffle of the
partial rows, so a hot account or type costs one partial row per task, not a
skewed partition. Percentages and means are exact (see functions.numeric).
Window functions with an empty frame only ever run over the handful of
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.config import STEPS_PER_DAY
from ledgerwatch.functions.numeric import exact_mean, int_div, pct
from ledgerwatch.functions.rules import is_drained


def _n() -> F.Column:
    return F.count(F.lit(1))


def _count_true(c: F.Column | str) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast("bigint"))


def simulated_day(step: F.Column | str = "step") -> F.Column:
    """Hourly step to simulated day: steps 0-23 are day 1, step 24 opens day 2."""
    step = F.col(step) if isinstance(step, str) else step
    return (int_div(step, F.lit(STEPS_PER_DAY)) + 1).cast("int")


def share_of_total(df: DataFrame, count_col: str, scale: int = 2,
                   name: str = "pct_of_total") -> DataFrame:
    """Add each row's share of the column's total, in percent, rounded exactly.

    The empty window frame puts every row in one partition, so use it only on
    aggregated rows (a handful of groups), never on transactions.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(name, pct(F.col(count_col), total, scale, 3 + scale))


def _measures() -> list[F.Column]:
    """All that the grouped KPIs count and sum. A KPI computes only those it uses, as Spark leaves the others out."""
    drained = F.coalesce(is_drained(), F.lit(False))
    return [
        _n().alias("rows"), F.sum("amount").cast("decimal(28,2)").alias("volume"), _count_true("is_fraud").alias("fraud"),
        _count_true("is_flagged_fraud").alias("flagged"), _count_true(F.col("is_fraud") & F.col("is_flagged_fraud")).alias("caught"),
        _count_true(F.col("risk_tier") == "HIGH").alias("high_risk"), F.count_distinct("name_orig").alias("senders"),
        F.count_if(drained).alias("drains"), F.sum(F.when(drained, F.col("is_fraud").cast("bigint"))).alias("fraud_drains")]


def grouped_totals(tx: DataFrame) -> DataFrame:
    """The measures of all grouped KPIs: by type, by tier, by day and over all rows.

    `by` names the grouping of a row; the other groupings' columns are null. There
    are a few dozen rows, to be stored and read by `kpis_from_totals`. Rows are first
    summed by type, tier and day at once, so that no scan task keeps more than a few
    sums. Distinct senders don't add up; the KPIs by day and over all rows, which
    report them, get them from each day's senders. They are null by type and by tier.
    """
    keys = ["type", "risk_tier", "simulated_day"]
    tx = tx.withColumn("simulated_day", simulated_day())
    added = ["rows", "volume", "fraud", "flagged", "caught", "high_risk", "drains", "fraud_drains"]
    cells = tx.groupBy(*keys).agg(*_measures()[:-3], *_measures()[-2:])
    left_out = F.grouping_id()
    by = F.when(left_out == 0b011, "type").when(left_out == 0b101, "risk_tier").when(left_out == 0b110, "simulated_day").otherwise("all")
    totals = (cells.groupingSets([[k] for k in keys] + [[]], *keys).agg(by.alias("by"), *[F.sum(c).alias(c) for c in added])
              .withColumn("volume", F.col("volume").cast("decimal(28,2)")))
    active = tx.select("simulated_day", "name_orig").distinct()
    senders = (active.groupBy("simulated_day").agg(F.lit("simulated_day").alias("by"), F.count("name_orig").alias("senders"))
               .unionByName(active.agg(F.lit(None).cast("int").alias("simulated_day"), F.lit("all").alias("by"),
                                       F.count_distinct("name_orig").alias("senders"))))
    same = (F.col("t.by") == F.col("s.by")) & F.col("t.simulated_day").eqNullSafe(F.col("s.simulated_day"))
    return totals.alias("t").join(F.broadcast(senders.alias("s")), same, "left").select("t.*", "s.senders")


def kpis_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """The grouped KPIs by name, from the rows of `grouped_totals`."""
    by = lambda grouping: totals.where(F.col("by") == grouping)
    # An empty table has no row of totals, but a summary.
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "senders")]
    whole = by("all").agg(*counts, *[F.sum(c).alias(c) for c in ("volume", "fraud", "flagged", "caught", "high_risk")])
    return {"executive_summary": _summary(whole), "fraud_by_type": _by_type(by("type")), "volume_trend": _trend(by("simulated_day")),
            "risk_distribution": _by_tier(by("risk_tier").where("risk_tier IS NOT NULL")), "balance_drain_analysis": _drains(by("type"))}


def executive_summary(tx: DataFrame) -> DataFrame:
    """One row of nine portfolio measures; an empty table gives zero counts and NULLs."""
    return _summary(tx.agg(*_measures()))


def _summary(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("rows").alias("total_transactions"),
        F.col("volume").cast("decimal(28,2)").alias("total_volume"),
        F.col("fraud").alias("total_fraud_cases"),
        pct(F.col("fraud"), F.col("rows"), 4, 8).alias("fraud_rate_pct"),
        F.col("flagged").alias("total_flagged"),
        pct(F.col("caught"), F.col("fraud"), 2, 5).alias("detection_recall_pct"),
        F.col("high_risk").alias("high_risk_count"),
        F.col("senders").alias("unique_senders"),
        exact_mean(F.col("volume"), F.col("rows")).alias("avg_transaction_amount"),
    )


def fraud_by_type(tx: DataFrame) -> DataFrame:
    """Per type: count, volume, fraud, fraud rate, mean amount and share of rows."""
    return _by_type(tx.groupBy("type").agg(*_measures()))


def _by_type(per_type: DataFrame) -> DataFrame:
    return (share_of_total(per_type.select("type", "rows", "volume", "fraud"), "rows", name="pct_of_total_txns")
            .select(
                F.col("type").alias("transaction_type"), F.col("rows").alias("total_count"),
                F.col("volume").alias("total_volume"),
                F.col("fraud").alias("fraud_count"),
                pct(F.col("fraud"), F.col("rows"), 4, 8).alias("fraud_rate_pct"),
                exact_mean(F.col("volume"), F.col("rows")).alias("avg_amount"),
                "pct_of_total_txns")
            .orderBy(F.col("total_volume").desc(), F.col("transaction_type")))


def volume_trend(tx: DataFrame) -> DataFrame:
    """Per simulated day: rows, volume, fraud rows and distinct active senders."""
    return _trend(tx.groupBy(simulated_day().alias("simulated_day")).agg(*_measures()))


def _trend(per_day: DataFrame) -> DataFrame:
    return per_day.select(
        "simulated_day", F.col("rows").alias("daily_transactions"), F.col("volume").alias("daily_volume"),
        F.col("fraud").alias("daily_fraud"), F.col("senders").alias("active_customers")).orderBy("simulated_day")


def risk_distribution(tx: DataFrame) -> DataFrame:
    """Per risk tier: rows, volume, fraud and share of all tiered rows."""
    return _by_tier(tx.where(F.col("risk_tier").isNotNull()).groupBy("risk_tier").agg(*_measures()))


def _by_tier(per_tier: DataFrame) -> DataFrame:
    rank = (F.when(F.col("risk_tier") == "HIGH", 1)
            .when(F.col("risk_tier") == "MEDIUM", 2).otherwise(3))
    return (share_of_total(per_tier.select("risk_tier", "rows", "volume", "fraud"), "rows")
            .select("risk_tier", F.col("rows").alias("count"), F.col("volume").alias("total_volume"),
                    F.col("fraud").alias("fraud_in_tier"), "pct_of_total")
            .orderBy(rank, F.col("risk_tier")))


def balance_drain_analysis(tx: DataFrame) -> DataFrame:
    """Per type: rows draining the origin balance, drain rate and fraudulent drains."""
    return _drains(tx.groupBy("type").agg(*_measures()))


def _drains(per_type: DataFrame) -> DataFrame:
    return (per_type.select(
        "type", F.col("drains").alias("balance_drain_count"), F.col("rows").alias("total_count"),
        pct(F.col("drains"), F.col("rows"), 2, 5).alias("drain_rate_pct"),
        F.col("fraud_drains").alias("confirmed_fraud_drains"))
        .orderBy(F.col("drain_rate_pct").desc(), F.col("type")))


def suspicious_accounts(tx: DataFrame, k: int = 20) -> DataFrame:
    """The k senders with most fraud rows, then most fraud volume.

    The fraud filter comes before grouping, so every measure covers fraud rows
    only and the personal rate is always 100. Top-k runs as a per-task
    bounded sort plus a final merge (TakeOrderedAndProject).
    """
    per_sender = (tx.where(F.col("is_fraud"))
                  .groupBy(F.col("name_orig").alias("account_id")).agg(
                      _n().alias("total_transactions"),
                      _count_true("is_fraud").alias("fraud_count"),
                      F.sum("amount").alias("total_volume"),
                      F.max("amount").alias("max_fraud_amount"),
                      F.count_if(F.col("type") == "TRANSFER").alias("transfer_count"),
                      F.count_if(F.col("type") == "CASH_OUT").alias("cash_out_count")))
    return (per_sender.select(
        "account_id", "total_transactions", "fraud_count",
        pct(F.col("fraud_count"), F.col("total_transactions"), 2, 5)
        .alias("personal_fraud_rate_pct"),
        F.col("total_volume").cast("decimal(28,2)").alias("total_volume"),
        exact_mean(F.col("total_volume"), F.col("total_transactions")).alias("avg_amount"),
        F.col("max_fraud_amount").cast("decimal(18,2)").alias("max_fraud_amount"),
        "transfer_count", "cash_out_count")
        .orderBy(F.col("fraud_count").desc(), F.col("total_volume").desc(), F.col("account_id"))
        .limit(k))


def normalized_fraud_trend(trend: DataFrame) -> DataFrame:
    """Daily fraud rescaled onto the volume axis: fraud * peak volume / peak fraud."""
    everything = Window.partitionBy()
    peak_volume = F.max("daily_volume").over(everything).cast("double")
    peak_fraud = F.max("daily_fraud").over(everything).cast("double")
    normalized = F.when(peak_fraud != 0,
                        F.col("daily_fraud").cast("double") * peak_volume / peak_fraud)
    return (trend.select("simulated_day", "daily_volume", "daily_fraud",
                         normalized.alias("normalized_fraud"))
            .orderBy("simulated_day"))


def hourly_fraud_profile(tx: DataFrame) -> DataFrame:
    """Per hour of the simulated day: rows, volume, fraud rows and fraud rate."""
    return (tx.groupBy((F.col("step") % STEPS_PER_DAY).cast("int").alias("hour_of_day")).agg(
        _n().alias("total_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_volume"),
        _count_true("is_fraud").alias("fraud_count"))
        .withColumn("fraud_rate_pct", pct(F.col("fraud_count"), F.col("total_count"), 4, 8))
        .orderBy("hour_of_day"))


def type_tier_matrix(tx: DataFrame) -> DataFrame:
    """Rows, fraud rows and volume per (type, risk tier) cell."""
    return (tx.groupBy("type", "risk_tier").agg(
        _n().alias("total_count"),
        _count_true("is_fraud").alias("fraud_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_volume"))
        .orderBy("type", "risk_tier"))


def daily_type_volume(tx: DataFrame) -> DataFrame:
    """Rows, volume and fraud per (simulated day, type)."""
    return (tx.groupBy(simulated_day().alias("simulated_day"), "type").agg(
        _n().alias("total_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_volume"),
        _count_true("is_fraud").alias("fraud_count"))
        .orderBy("simulated_day", "type"))


def destination_profile(tx: DataFrame) -> DataFrame:
    """Per receiving account: rows, amount and fraud received, distinct senders, step span.

    Distinct senders are counted by first grouping on (receiver, sender), a
    partial-aggregate-friendly plan that keeps a busy collecting account's
    rows spread over many tasks.
    """
    pairs = tx.groupBy("name_dest", "name_orig").agg(
        _n().alias("n"), F.sum("amount").alias("vol"),
        _count_true("is_fraud").alias("fraud"),
        F.min("step").alias("lo"), F.max("step").alias("hi"))
    return pairs.groupBy(F.col("name_dest").alias("account_id")).agg(
        F.sum("n").alias("received_count"),
        F.sum("vol").cast("decimal(28,2)").alias("received_volume"),
        F.sum("fraud").cast("bigint").alias("fraud_received"),
        F.count(F.col("name_orig")).alias("distinct_senders"),
        F.min("lo").alias("first_step"),
        F.max("hi").alias("last_step"))


def sender_velocity(tx: DataFrame, hours: int = STEPS_PER_DAY) -> DataFrame:
    """Per sender and active step: rows and volume sent in the trailing `hours` steps.

    Rows are first aggregated per (sender, step), with partial aggregation in
    every scan task; the range window then runs over at most one row per step
    and sender (743 steps in a month), so even the busiest sender's window
    stays small.
    """
    per_step = tx.groupBy(F.col("name_orig").alias("account_id"), "step").agg(
        _n().alias("rows"), F.sum("amount").alias("volume"))
    trailing = (Window.partitionBy("account_id").orderBy("step")
                .rangeBetween(-(hours - 1), Window.currentRow))
    return per_step.select(
        "account_id", "step",
        F.sum("rows").over(trailing).cast("bigint").alias("rows_window"),
        F.sum("volume").over(trailing).cast("decimal(28,2)").alias("volume_window"))


def dormant_account_drains(tx: DataFrame, quiet_steps: int = 7 * STEPS_PER_DAY) -> DataFrame:
    """Senders that wake after `quiet_steps` or more silent steps with a draining outflow.

    One row per sender and waking step: the step, the silent gap before it,
    the rows sent at that step and whether a TRANSFER or CASH_OUT at that step
    took the balance from above zero to zero. Rows are first reduced to one per
    (sender, step), so the gap window holds at most one row per step.
    """
    outflow = F.col("type").isin("TRANSFER", "CASH_OUT")
    drain = F.coalesce(outflow & is_drained(), F.lit(False))
    per_step = tx.groupBy(F.col("name_orig").alias("account_id"), "step").agg(
        _n().alias("rows_at_step"), F.bool_or(drain).alias("drained"))
    previous = F.lag("step").over(Window.partitionBy("account_id").orderBy("step"))
    gaps = per_step.withColumn("gap_steps", (F.col("step") - previous).cast("int"))
    return (gaps.where((F.col("gap_steps") >= quiet_steps) & F.col("drained"))
            .select("account_id", "step", "gap_steps", "rows_at_step"))
