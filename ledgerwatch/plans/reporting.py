"""Read-only analytics jobs over a tables folder.

Each job takes a SparkSession and the folder holding the extract tables, and
returns a lazy DataFrame. The transactions are derived from the extract lines
in the same plan (validate, refuse, enrich), so every report is one pass over
the extract with its own aggregation; nothing is collected to the Spark driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import rules
from ledgerwatch.operators import alerts, kpis, lines, quality, scoring
from ledgerwatch.plans import storage
from ledgerwatch.session import line_writes, new_run_dir, storage_root
from ledgerwatch.sources import tables


def loaded_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a load of the whole extract accepts, without id and load time.

    Reports read the typed, validated transactions rather than re-parsing the
    extract text each time: the table is built once per version of the
    extract under the storage root and shared by every report over that
    version. The copy is keyed by the digest of the extract's files and of
    the load's plan, so a new extract or a changed rule builds a new copy.
    """
    raw_path = f"{tables_dir.rstrip('/')}/{tables.RAW_LINES}.parquet"
    build = lines.transactions(tables.raw_lines(spark, tables_dir))
    digest = hashlib.sha1((storage.input_signature(spark, raw_path) + "\n"
                           + storage.plan_fingerprint(build)).encode("utf-8")).hexdigest()
    target = f"{storage_root(spark)}/ledgerwatch/transactions-by-extract/{digest}"
    with line_writes(spark):
        return storage.publish_once(spark, target, build)


# -- line level -------------------------------------------------------------

def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with the first rule it fails; rejected lines are stored apart from valid ones."""
    path = f"{new_run_dir(spark, 'validation')}/lines"
    lines_with_reason = quality.validate(tables.raw_lines(spark, tables_dir))
    lines_with_reason.withColumn("rejected", F.col("reject_reason").isNotNull()).write.partitionBy("rejected").parquet(path)
    return spark.read.parquet(path).drop("rejected")


def schema_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.schema_violations(tables.raw_lines(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(tables.raw_lines(spark, tables_dir))


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.file_quality_report(tables.raw_lines(spark, tables_dir))


def filter_positive_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.filter_positive_amount(tables.raw_lines(spark, tables_dir))


def filter_valid_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.filter_valid_type(tables.raw_lines(spark, tables_dir))


def filter_accounts_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.filter_accounts_present(tables.raw_lines(spark, tables_dir))


def canonical_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.canonical_columns(tables.raw_lines(spark, tables_dir))


def _valid_fields(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    """Some parsed fields of the valid lines; of the others, only those that the quality rules test are read."""
    return lines.valid_lines(lines.classify_lines(tables.raw_lines(spark, tables_dir), only=("source_row", "reject_reason", *fields)))


def balance_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid_fields(spark, tables_dir, "oldbalanceOrg", "newbalanceOrig").select(
        "source_row", rules.balance_delta("oldbalanceOrg", "newbalanceOrig").alias("balance_delta"))


def boolean_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = lines.parse_lines(tables.raw_lines(spark, tables_dir))
    return parsed.select("source_row",
                         (F.col("isFraud") != 0).alias("is_fraud"),
                         (F.col("isFlaggedFraud") != 0).alias("is_flagged_fraud"))


def balance_drained(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid_fields(spark, tables_dir, "oldbalanceOrg", "newbalanceOrig").select(
        "source_row", rules.is_drained("oldbalanceOrg", "newbalanceOrig").alias("drained"))


def transaction_risk_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid_fields(spark, tables_dir, "type", "amount_wide", "oldbalanceOrg", "newbalanceOrig").select(
        "source_row", rules.risk_tier("type", "amount_wide", "oldbalanceOrg", "newbalanceOrig").alias("risk_tier"))


def dedup_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.dedup_source_rows(loaded_transactions(spark, tables_dir))


def late_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_line_report(tables.raw_lines(spark, tables_dir),
                                    tables.file_manifest(spark, tables_dir))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_line_report(tables.raw_lines(spark, tables_dir))


def file_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, how long after their hour window files arrive, and how often again."""
    return quality.file_arrival_lag(tables.file_manifest(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.redelivered_files(tables.file_manifest(spark, tables_dir))


# -- KPIs -------------------------------------------------------------------

def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.executive_summary(loaded_transactions(spark, tables_dir))


def fraud_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.fraud_by_type(loaded_transactions(spark, tables_dir))


def volume_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.volume_trend(loaded_transactions(spark, tables_dir))


def risk_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.risk_distribution(loaded_transactions(spark, tables_dir))


def balance_drain_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.balance_drain_analysis(loaded_transactions(spark, tables_dir))


def suspicious_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.suspicious_accounts(loaded_transactions(spark, tables_dir))


def normalized_fraud_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.normalized_fraud_trend(volume_trend(spark, tables_dir))


def hourly_fraud_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.hourly_fraud_profile(loaded_transactions(spark, tables_dir))


def type_tier_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.type_tier_matrix(loaded_transactions(spark, tables_dir))


def daily_type_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_type_volume(loaded_transactions(spark, tables_dir))


def sender_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.sender_velocity(loaded_transactions(spark, tables_dir))


def dormant_account_drains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.dormant_account_drains(loaded_transactions(spark, tables_dir))


def destination_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.destination_profile(loaded_transactions(spark, tables_dir))


# -- accounts ---------------------------------------------------------------

def account_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.account_profile(loaded_transactions(spark, tables_dir))


def most_active_sender(tx: DataFrame) -> str | None:
    """The sender with most rows (ties to the smallest name): the default
    account for a single-account lookup. One small aggregate, one value back."""
    top = (tx.groupBy("name_orig").count()
           .orderBy(F.col("count").desc(), F.col("name_orig")).limit(1).collect())
    return top[0]["name_orig"] if top else None


def account_risk_score(spark: SparkSession, tables_dir: str,
                       account: str | None = None) -> DataFrame:
    """Score one account; by default the busiest sender of the extract."""
    tx = loaded_transactions(spark, tables_dir)
    if account is None:
        account = most_active_sender(tx) or ""
    return scoring.account_risk_score(tx, account)


def account_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every sender, store the scores as an account_scores table and read it back."""
    path = f"{new_run_dir(spark, 'scores')}/account_scores"
    scoring.account_risk_scores(loaded_transactions(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def score_requested_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_requested_accounts(loaded_transactions(spark, tables_dir),
                                            tables.score_requests(spark, tables_dir))


def account_risk_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender, the days on which its risk level changed."""
    return scoring.account_risk_history(loaded_transactions(spark, tables_dir))


def misspelled_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups that missed a known account by letter case or outer white space."""
    return scoring.misspelled_score_requests(loaded_transactions(spark, tables_dir),
                                             tables.score_requests(spark, tables_dir))


def high_risk_alert_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HIGH-tier transactions with their sender's history."""
    return alerts.high_risk_alert_context(loaded_transactions(spark, tables_dir))


def split_amount_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large sums that left an account within a day in smaller parts."""
    return alerts.split_amount_alerts(dedup_source_rows(spark, tables_dir))


def account_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.account_level_distribution(account_risk_scores(spark, tables_dir))
