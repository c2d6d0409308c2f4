"""Stored KPI snapshots served until they are older than a time-to-live.

Each KPI lives under `<root>/<kpi_name>/` as versioned folders and a pointer
to the current one. A refresh recomputes a KPI only when it has no snapshot,
the caller forces it, or the stored `computed_at` is more than `ttl_seconds`
before `now`; it writes a whole new version and then moves the pointer, so a
reader never sees a partial snapshot and never reads a folder being written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from ledgerwatch.operators import kpis
from ledgerwatch.plans import storage

TTL_SECONDS = 300
COMPUTED_AT = "_COMPUTED_AT"

# The six dashboard KPIs, by the name their snapshot is stored under. All but the last come from grouped totals.
KPI_NAMES = ("executive_summary", "fraud_by_type", "volume_trend", "risk_distribution",
             "balance_drain_analysis", "suspicious_accounts")


def compute_kpis(spark: SparkSession, tx: DataFrame, totals_path: str) -> dict[str, DataFrame]:
    """All six KPIs, with one scan of `tx` for the grouped ones, whose totals are written to `totals_path`,
    and one of its fraud rows for the accounts."""
    kpis.grouped_totals(tx).coalesce(1).write.parquet(totals_path)
    return kpis.kpis_from_totals(spark.read.parquet(totals_path)) | {"suspicious_accounts": kpis.suspicious_accounts(tx)}


STATUS = StructType([
    StructField("kpi_name", StringType(), False),
    StructField("computed_at", TimestampNTZType(), True),
    StructField("row_count", LongType(), True),
])


def read_snapshot(spark: SparkSession, root: str, kpi_name: str) -> DataFrame | None:
    """The stored snapshot of one KPI (with its computed_at column), or None."""
    version = storage.current_version(spark, f"{root}/{kpi_name}")
    return spark.read.parquet(version) if version else None


def _computed_at(spark: SparkSession, kpi_root: str) -> dt.datetime | None:
    """When the stored snapshot was computed; it may have no rows that could tell."""
    version = storage.current_version(spark, kpi_root)
    text = storage.latest(spark, f"{version}/{COMPUTED_AT}")[1] if version else None
    return dt.datetime.fromisoformat(text) if text else None


def refresh_kpis(spark: SparkSession, tx: DataFrame, root: str, now: dt.datetime,
                 force: bool = False, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Recompute stale KPI snapshots and report (kpi_name, computed_at, row_count)."""
    status, found = [], None
    for name in KPI_NAMES:
        kpi_root = f"{root}/{name}"
        stored = read_snapshot(spark, root, name)
        stored_at = _computed_at(spark, kpi_root)
        stale = (stored is None or force or stored_at is None
                 or (now - stored_at).total_seconds() > ttl_seconds)
        if stale:
            found = found or compute_kpis(spark, tx, storage.new_version(f"{root}/totals")[1])
            version, path = storage.new_version(kpi_root)
            # Sort keys are kept by writing a single ordered file per snapshot:
            # every KPI result is a handful of aggregated rows.
            (found[name].withColumn("computed_at", F.lit(now).cast(TimestampNTZType()))
             .coalesce(1).write.parquet(path))
            storage.publish(spark, f"{path}/{COMPUTED_AT}", now.isoformat())
            storage.commit_version(spark, kpi_root, version)
            stored_at = now
            stored = read_snapshot(spark, root, name)
        status.append((name, stored_at, stored.count()))
    return spark.createDataFrame(status, STATUS)


def kpi_snapshot_refresh(spark: SparkSession, tables_dir: str,
                         now: dt.datetime = dt.datetime(2026, 5, 1), force: bool = False) -> DataFrame:
    """First refresh of a new snapshot store over the extract: every KPI computed at `now`."""
    from ledgerwatch.plans.reporting import loaded_transactions
    from ledgerwatch.session import new_run_dir

    return refresh_kpis(spark, loaded_transactions(spark, tables_dir),
                        new_run_dir(spark, "kpi_snapshots"), now, force)
