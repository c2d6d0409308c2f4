"""From extract lines to transactions: typing, validation, refusal, enrichment.

`classify_lines` types every field and attaches the first failed quality rule
and the list of schema refusals in one projection; the other functions are
filters and projections over it. None of them shuffles, so a load is a single
scan-filter-project stage per input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ledgerwatch.config import CSV_FIELDS, DEFAULT_TIERS, MONEY_FIELDS, TierRules
from ledgerwatch.functions import parsing as P
from ledgerwatch.functions import rules as R
from ledgerwatch.session import fence

# Columns of the transactions table without the id and load time.
TRANSACTION_COLUMNS: tuple[str, ...] = (
    "source_row", "step", "type", "amount", "name_orig",
    "balance_orig_before", "balance_orig_after", "name_dest",
    "balance_dest_before", "balance_dest_after", "is_fraud", "is_flagged_fraud",
    "balance_delta", "risk_tier",
)
TABLE_COLUMNS: tuple[str, ...] = ("id",) + TRANSACTION_COLUMNS + ("loaded_at",)


def parse_lines(raw: DataFrame, keep_line: bool = False) -> DataFrame:
    """Type the eleven extract fields, keeping their extract names.

    Adds `amount_wide` (the amount without the table's size limit, for the
    quality rules) and `money_overflow` (a money field too large for the table).
    With `keep_line`, the original text of the fields is kept in a `line` struct.
    Each money field is cast once, in its own projection, and both its value
    and its overflow test are read from that.
    """
    extra = [F.struct(*[F.col(c) for c in CSV_FIELDS]).alias("line")] if keep_line else []
    keys = [c for c in ("source_row", "file_name") if c in raw.columns]
    wide = raw.select(
        *extra, *keys,
        P.integer("step").alias("step"),
        P.text("type").alias("type"),
        P.text("nameOrig").alias("nameOrig"),
        P.text("nameDest").alias("nameDest"),
        P.integer("isFraud").alias("isFraud"),
        P.integer("isFlaggedFraud").alias("isFlaggedFraud"),
        *[P.money_text(c).alias(f"_ok_{c}") for c in MONEY_FIELDS],
        *[P.wide_cast(c).alias(f"_w_{c}") for c in MONEY_FIELDS])
    overflow = F.lit(False)
    for c in MONEY_FIELDS:
        overflow = overflow | P.overflow_of(F.col(f"_ok_{c}"), F.col(f"_w_{c}"))
    return wide.select(
        *(["line"] if keep_line else []), *keys, "step", "type",
        P.money_of(F.col("_ok_amount"), F.col("_w_amount")).alias("amount"),
        "nameOrig",
        P.money_of(F.col("_ok_oldbalanceOrg"), F.col("_w_oldbalanceOrg")).alias("oldbalanceOrg"),
        P.money_of(F.col("_ok_newbalanceOrig"), F.col("_w_newbalanceOrig")).alias("newbalanceOrig"),
        "nameDest",
        P.money_of(F.col("_ok_oldbalanceDest"), F.col("_w_oldbalanceDest")).alias("oldbalanceDest"),
        P.money_of(F.col("_ok_newbalanceDest"), F.col("_w_newbalanceDest")).alias("newbalanceDest"),
        "isFraud", "isFlaggedFraud",
        F.when(F.col("_ok_amount"), F.col("_w_amount")).alias("amount_wide"),
        overflow.alias("money_overflow"),
    )


def classify_lines(raw: DataFrame, keep_line: bool = False, only: tuple[str, ...] | None = None) -> DataFrame:
    """Parsed lines with `reject_reason` (first failed rule, NULL if valid) and
    `violations` (schema refusals of a valid line, empty if none).

    The result is fenced: filters on the reason or refusals do not re-run the
    parsing below them. A fence keeps all its columns alive, so a caller that needs
    few names them in `only`, and no other field is read or parsed.
    """
    parsed = parse_lines(raw, keep_line)
    reason = R.reject_reason("amount_wide", "type", "nameOrig", "nameDest")
    violations = R.schema_violations(
        F.col("step"), F.col("isFraud"), F.col("isFlaggedFraud"),
        F.col("nameOrig"), F.col("nameDest"), F.col("money_overflow"))
    classified = (parsed
                  .withColumn("reject_reason", reason)
                  .withColumn("violations",
                              F.when(F.col("reject_reason").isNull(), violations)
                              .otherwise(F.array().cast("array<string>"))))
    return fence(classified.select(*only) if only else classified, pass_through=("source_row", "file_name"))


def valid_lines(classified: DataFrame) -> DataFrame:
    """Lines that pass the three quality rules (schema refusals not applied)."""
    return classified.where(F.col("reject_reason").isNull())


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Valid lines the transactions table accepts."""
    return classified.where(F.col("reject_reason").isNull() & (F.size("violations") == 0))


def to_canonical(lines: DataFrame, rules: TierRules = DEFAULT_TIERS,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Rename to the table's columns, turn labels into booleans, derive delta and tier.

    Columns named in `carry` (for example file_name) are passed through at the end.
    """
    return lines.select(
        "source_row", "step", "type", "amount",
        F.col("nameOrig").alias("name_orig"),
        F.col("oldbalanceOrg").alias("balance_orig_before"),
        F.col("newbalanceOrig").alias("balance_orig_after"),
        F.col("nameDest").alias("name_dest"),
        F.col("oldbalanceDest").alias("balance_dest_before"),
        F.col("newbalanceDest").alias("balance_dest_after"),
        R.as_flag("isFraud").alias("is_fraud"),
        R.as_flag("isFlaggedFraud").alias("is_flagged_fraud"),
        R.balance_delta("oldbalanceOrg", "newbalanceOrig").alias("balance_delta"),
        R.risk_tier("type", "amount_wide", "oldbalanceOrg", "newbalanceOrig", rules)
        .alias("risk_tier"),
        *carry,
    )


def canonical_columns(raw: DataFrame, rules: TierRules = DEFAULT_TIERS) -> DataFrame:
    """Valid extract lines in the table's names and order (refusals not applied)."""
    return to_canonical(valid_lines(classify_lines(raw)), rules)


def transactions(raw: DataFrame, rules: TierRules = DEFAULT_TIERS) -> DataFrame:
    """The rows a load accepts, as table columns without id and load time.

    Lazy and shuffle-free: analytics compose on it directly, so a KPI is one
    scan of the extract plus its own aggregation. The file name is not part of
    a transaction and is left unread.
    """
    return to_canonical(accepted_lines(classify_lines(raw.drop("file_name"))), rules)


def with_defaults(df: DataFrame, first_id: int, now) -> DataFrame:
    """Fill the table defaults: a fresh unique id, the load time, a false flag.

    Ids are `first_id` plus Spark's monotonically increasing id: unique and
    increasing within a load, with gaps, and stable when a task is retried
    because the id depends only on the split and the row's place in it. A later
    load passes a `first_id` above this load's largest id.
    """
    out = df.withColumn("id", F.lit(first_id).cast("bigint") + F.monotonically_increasing_id())
    out = out.withColumn("loaded_at", F.lit(now).cast(TimestampNTZType()))
    if "is_flagged_fraud" not in df.columns:
        out = out.withColumn("is_flagged_fraud", F.lit(False))
    if "is_fraud" not in df.columns:
        out = out.withColumn("is_fraud", F.lit(False))
    return out


def dedup_source_rows(tx: DataFrame) -> DataFrame:
    """One row per source record, with how many accepted copies arrived.

    Re-sent lines are identical, so any copy's values stand for all; the
    aggregation is partial per split before the shuffle on source_row.
    """
    carried = ["step", "type", "amount", "name_orig", "name_dest", "is_fraud",
               "is_flagged_fraud", "risk_tier"]
    return (tx.groupBy("source_row")
            .agg(*[F.first(c).alias(c) for c in carried],
                 F.count(F.lit(1)).alias("copies_received"))
            .select("source_row", *carried, "copies_received"))
