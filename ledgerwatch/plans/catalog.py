"""Tables in the session catalog: the transactions and audit log, and a table over separate loads."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schema
from ledgerwatch.plans import storage

if TYPE_CHECKING:
    from ledgerwatch.plans.load import TablePaths


def _ddl(struct) -> str:
    cols = []
    for f in struct.fields:
        cols.append(f"`{f.name}` {f.dataType.simpleString()}"
                    + ("" if f.nullable else " NOT NULL"))
    return ", ".join(cols)


def create_tables(spark: SparkSession, location: str, database: str | None = None) -> list[str]:
    """Create `transactions` and `audit_log` as Parquet tables under `location`
    if they do not exist yet; existing tables and their data are left alone.
    Returns the qualified table names."""
    prefix = f"{database}." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, struct in (("transactions", schema.TRANSACTIONS), ("audit_log", schema.AUDIT_LOG)):
        table = f"{prefix}{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(struct)}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{name}'")
        names.append(table)
    return names


def create_loads_table(spark: SparkSession, table: str, paths: TablePaths) -> str:
    """Create catalog table `table` over the committed loads at `paths`; returns its name.

    It has a partition for each load, so SQL users see what readers of the loads see.
    """
    spark.sql(f"CREATE TABLE {table} ({_ddl(schema.TRANSACTIONS)}, load_id STRING) USING parquet "
              f"PARTITIONED BY (load_id) LOCATION '{paths.root}/catalog/{table}'")
    add_loads(spark, table, paths)
    return table


def add_loads(spark: SparkSession, table: str, paths: TablePaths) -> None:
    """Give `table` a partition for each committed load that it lacks."""
    log = storage.read_parquet_or_empty(spark, paths.load_log, schema.LOAD_LOG)
    shown = spark.sql(f"SHOW PARTITIONS {table}").select(F.regexp_extract("partition", "^load_id=(.*)$", 1).alias("load_id"))
    # One after a load, or all when a table is made over earlier loads.
    for row in log.join(shown, "load_id", "left_anti").select("load_id").toLocalIterator():
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (load_id = '{row.load_id}') "
                  f"LOCATION '{paths.loads}/load_id={row.load_id}/outcome=loaded'")
