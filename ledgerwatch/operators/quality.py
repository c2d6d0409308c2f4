"""Load quality: rule filters, rejects, schema refusals and per-file reconciliation."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schema
from ledgerwatch.config import MAX_ACCOUNT_CHARS, MAX_MONEY_INTEGER_DIGITS, MAX_TYPE_CHARS, STEP_ZERO
from ledgerwatch.functions import parsing as P
from ledgerwatch.functions import rules as R
from ledgerwatch.functions.numeric import pct
from ledgerwatch.operators.lines import classify_lines


def filter_positive_amount(raw: DataFrame) -> DataFrame:
    """Rule 1 alone: lines whose amount is present and above zero."""
    amount = P.wide_money("amount")
    return (raw.where(R.positive_amount(amount))
            .select("source_row", P.money("amount").alias("amount")))


def filter_valid_type(raw: DataFrame) -> DataFrame:
    """Rule 2 alone: lines whose type is exactly one of the five known types."""
    return raw.where(R.valid_type(P.text("type"))).select("source_row", "type")


def filter_accounts_present(raw: DataFrame) -> DataFrame:
    """Rule 3 alone: lines that name both accounts (names returned unchanged)."""
    return (raw.where(R.accounts_present(P.text("nameOrig"), P.text("nameDest")))
            .select("source_row", "nameOrig", "nameDest"))


def validate(raw: DataFrame) -> DataFrame:
    """Every line with the first rule it fails (`reject_reason`), NULL when valid."""
    return classify_lines(raw, only=("source_row", "file_name", "reject_reason"))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) lines; together they are exactly the input."""
    classified = classify_lines(raw)
    return (classified.where(F.col("reject_reason").isNull()),
            classified.where(F.col("reject_reason").isNotNull()))


def schema_violations(raw: DataFrame) -> DataFrame:
    """One row per valid line and table constraint it breaks."""
    return (classify_lines(raw)
            .where(F.col("reject_reason").isNull())
            .select("source_row", F.explode("violations").alias("violation")))


def _rule_counts(classified: DataFrame, keys: list[str]) -> DataFrame:
    reason = F.col("reject_reason")
    aggs = [
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(reason == R.REJECT_AMOUNT).alias("rejected_amount"),
        F.count_if(reason == R.REJECT_TYPE).alias("rejected_type"),
        F.count_if(reason == R.REJECT_ACCOUNT).alias("rejected_account"),
    ]
    if "violations" in classified.columns:
        aggs.append(F.count_if(reason.isNull() & (F.size("violations") > 0)).alias("refused"))
    return classified.groupBy(*keys).agg(*aggs) if keys else classified.agg(*aggs)


def quality_report(raw: DataFrame) -> DataFrame:
    """One row: lines read, rejects per rule, total rejects and reject percentage."""
    counts = _rule_counts(classify_lines(raw, only=("reject_reason",)), [])
    total = F.col("rejected_amount") + F.col("rejected_type") + F.col("rejected_account")
    return counts.select(
        "rows_read", "rejected_amount", "rejected_type", "rejected_account",
        total.alias("rejected_total"),
        pct(total, F.col("rows_read"), 2, 5).alias("reject_pct"))


def file_quality_report(raw: DataFrame) -> DataFrame:
    """Per extract file: lines read, rejects per rule, refusals and rows loaded."""
    counts = _rule_counts(classify_lines(raw, only=("file_name", "reject_reason", "violations")), ["file_name"])
    rejects = F.col("rejected_amount") + F.col("rejected_type") + F.col("rejected_account")
    return counts.select(
        "file_name", "rows_read", "rejected_amount", "rejected_type", "rejected_account",
        "refused", (F.col("rows_read") - rejects - F.col("refused")).alias("loaded"))


def late_line_report(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per extract file: lines whose step lies before or after the file's window.

    The manifest may list a file once per delivery with the same window; it is
    reduced to one window per file before the join, so redeliveries do not
    multiply lines. The window table has one row per file and is joined on
    file_name after the lines are pre-aggregated per (file, step).
    """
    windows = files.groupBy("file_name").agg(
        F.min("first_step").alias("first_step"), F.max("last_step").alias("last_step"))
    per_step = (raw.select("file_name", P.integer("step").alias("step"))
                .groupBy("file_name", "step").agg(F.count(F.lit(1)).alias("n")))
    joined = per_step.join(windows, "file_name", "left")
    late = F.col("step") < F.col("first_step")
    early = F.col("step") > F.col("last_step")
    return (joined.groupBy("file_name").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_lines"),
        F.coalesce(F.sum(F.when(early, F.col("n"))), F.lit(0)).cast("bigint").alias("early_lines"),
        F.max(F.when(late, F.col("first_step") - F.col("step"))).cast("int")
        .alias("max_steps_late")))


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Source records delivered on two or more lines, with the copy count."""
    return (raw.groupBy("source_row")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("file_name").alias("file_name"))
            .where(F.col("copies") >= 2)
            .select("source_row", "file_name", "copies"))


def redelivered_files(files: DataFrame) -> DataFrame:
    """Extract files the manifest lists more than once."""
    return (files.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("delivered_at").alias("first_delivered_at"),
                 F.max("delivered_at").alias("last_delivered_at"))
            .where(F.col("deliveries") >= 2))


def file_arrival_lag(files: DataFrame) -> DataFrame:
    """Delay of each feed's files, from the end of their hour window to their first delivery.

    A file counts once, by its earliest delivery (of several at that time, the one with
    the latest window); redeliveries are all others. Lags are seconds, negative if early.
    """
    first = F.min(F.struct("delivered_at", (-F.col("last_step")).alias("step"))).alias("first")
    per_file = files.groupBy("feed_id", "file_name").agg(first, F.count(F.lit(1)).alias("deliveries"))
    window_end = F.lit(STEP_ZERO).cast("timestamp_ntz") + F.make_dt_interval(hours=1 - F.col("first.step"))
    delay = F.col("first.delivered_at").cast("timestamp_ntz") - window_end
    units = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
    lag = sum((F.extract(F.lit(u), delay).cast("double") * n for u, n in units.items()), F.lit(0.0))
    return (per_file.withColumn("lag", lag).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("deliveries") > 1).alias("redelivered_files"),
        F.sum(F.col("deliveries") - 1).alias("redeliveries"), F.min("lag").alias("min_lag_seconds"),
        F.avg("lag").alias("avg_lag_seconds"), F.max("lag").alias("max_lag_seconds")))


def duplicate_ids(table: DataFrame) -> DataFrame:
    """Each id that two or more rows of `table` share, with their number."""
    return (table.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def constraint_violations(table: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Per constraint of the transactions table, the rows of `table` that break it.

    Stored files enforce none of them. `duplicates` is what `duplicate_ids` found.
    All other constraints are counted in one pass without a shuffle of rows; money
    may be of a wider type than the table's own.
    """
    limit = F.lit(Decimal(10) ** MAX_MONEY_INTEGER_DIGITS)
    money = [f.name for f in schema.TRANSACTIONS.fields if f.dataType == schema.MONEY and f.name != "balance_delta"]
    broken = {f"{f.name}_required": F.col(f.name).isNull()
              for f in schema.TRANSACTIONS.fields if not f.nullable and f.name != "id"}
    broken |= {f"{c}_length": F.char_length(c) > most for c, most in
               (("type", MAX_TYPE_CHARS), ("name_orig", MAX_ACCOUNT_CHARS), ("name_dest", MAX_ACCOUNT_CHARS))}
    broken["money_overflow"] = reduce(lambda a, b: a | b, [F.coalesce(F.abs(c) >= limit, F.lit(False)) for c in money])
    counts = table.agg(*[F.count_if(rule).alias(name) for name, rule in broken.items()])
    per_rule = counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), F.col(name).alias("violations")) for name in broken])))
    return duplicates.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations")).select(
        F.lit("id_unique").alias("constraint_name"), "violations").union(per_rule)


def load_verification(tx: DataFrame) -> DataFrame:
    """Row count and fraud rows of a transactions table (fraud NULL when empty)."""
    return tx.agg(F.count(F.lit(1)).alias("row_count"),
                  F.sum(F.col("is_fraud").cast("bigint")).alias("fraud_count"))
