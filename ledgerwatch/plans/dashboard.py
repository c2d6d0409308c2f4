"""Dashboard datasets and the six KPIs published as SQL views.

`publish_kpi_views` registers each KPI as a named view defined over a catalog
table, so `SELECT * FROM vw_...` is planned against the table as it is when
queried. Over a table of loads, the views show a load from its commit on.

`refresh_dashboard` computes every dataset the dashboard shows and stores
them together as one version, switching readers over only when all are
written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerwatch.operators import kpis, reports
from ledgerwatch.plans import storage
from ledgerwatch.plans.catalog import create_loads_table
from ledgerwatch.plans.load import TablePaths, load_extract
from ledgerwatch.plans.snapshots import compute_kpis
from ledgerwatch.session import new_run_dir
from ledgerwatch.sources import tables

VIEWS = {
    "vw_executive_summary": kpis.executive_summary,
    "vw_fraud_by_type": kpis.fraud_by_type,
    "vw_volume_trend": kpis.volume_trend,
    "vw_suspicious_accounts": kpis.suspicious_accounts,
    "vw_risk_distribution": kpis.risk_distribution,
    "vw_balance_drain_analysis": kpis.balance_drain_analysis,
}

COUNTS = StructType([StructField("name", StringType(), False),
                     StructField("row_count", LongType(), False)])


def publish_kpi_views(spark: SparkSession, table: str) -> list[str]:
    """Register the six KPI views over catalog table `table`; returns their names."""
    for name, build in VIEWS.items():
        build(spark.table(table)).createOrReplaceTempView(name)
    return list(VIEWS)


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """(view_name, row_count) of `SELECT *` on each view, as one lazy union."""
    parts = [spark.table(v).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(v).alias("view_name"), "row_count") for v in views]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_datasets(found: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every dataset the dashboard draws, by name, from the six KPIs."""
    return {
        "kpi_cards": reports.kpi_cards(found["executive_summary"]),
        "fraud_by_type": found["fraud_by_type"],
        "volume_trend": found["volume_trend"],
        "normalized_fraud_trend": kpis.normalized_fraud_trend(found["volume_trend"]),
        "risk_distribution": found["risk_distribution"],
        "balance_drain_analysis": found["balance_drain_analysis"],
        "suspicious_accounts_report": reports.suspicious_accounts_report(found["suspicious_accounts"]),
    }


def refresh_dashboard(spark: SparkSession, tx: DataFrame, root: str,
                      now: dt.datetime | None = None) -> DataFrame:
    """Write all dashboard datasets as one new version; returns (dataset, rows, computed_at)."""
    now = now or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    name, path = storage.new_version(root)
    counts = []
    for dataset, df in dashboard_datasets(compute_kpis(spark, tx, f"{path}/totals")).items():
        # Each dataset is a handful of aggregated rows: one ordered file.
        df.withColumn("computed_at", F.lit(now).cast("timestamp_ntz")).coalesce(1) \
          .write.parquet(f"{path}/{dataset}")
        counts.append((dataset, spark.read.parquet(f"{path}/{dataset}").count()))
    storage.commit_version(spark, root, name)
    return (spark.createDataFrame(counts, "dataset string, row_count long")
            .withColumn("computed_at", F.lit(now).cast("timestamp_ntz")))


def read_dashboard(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    version = storage.current_version(spark, root)
    if version is None:
        raise ValueError(f"no dashboard has been published under {root}")
    return spark.read.parquet(f"{version}/{dataset}")


# -- jobs over a tables folder -------------------------------------------------

def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerwatch.plans.reporting import executive_summary
    return reports.kpi_cards(executive_summary(spark, tables_dir))


def suspicious_accounts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerwatch.plans.reporting import suspicious_accounts
    return reports.suspicious_accounts_report(suspicious_accounts(spark, tables_dir))


def publish_kpi_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the extract into a catalog table, publish the six views, count their rows."""
    paths = TablePaths(new_run_dir(spark, "views"))
    table = create_loads_table(spark, f"transactions_{uuid.uuid4().hex[:10]}", paths)
    load_extract(spark, tables.raw_lines(spark, tables_dir), paths, source=tables_dir, table=table)
    return view_row_counts(spark, publish_kpi_views(spark, table))


def fraud_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and publish every dashboard dataset over the extract."""
    from ledgerwatch.plans.reporting import loaded_transactions
    return refresh_dashboard(spark, loaded_transactions(spark, tables_dir),
                             new_run_dir(spark, "dashboard"), dt.datetime(2026, 5, 1))
