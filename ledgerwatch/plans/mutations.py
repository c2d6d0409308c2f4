"""Versioned transactions table with an append-only audit log.

A change never rewrites the folder being read. It writes the new rows as a new
version folder, writes its audit entries into a folder of the audit log under that
version's name, and then commits by publishing the next numbered commit file,
which lists every committed version. Readers resolve the current rows and the
visible audit entries from the newest commit file, so both appear together or not
at all; a failed change leaves only unlisted folders.

Loads and changes may run side by side. A version says which loads it took in, and
readers add all later loads to it, so a load never waits for a change. Of two
changes that start from the same version, the one that commits second starts again
from what the first one left.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwatch import schema
from ledgerwatch.operators import audit
from ledgerwatch.plans import storage
from ledgerwatch.plans.load import TablePaths, load_extract, read_load_log, read_transactions
from ledgerwatch.session import new_run_dir
from ledgerwatch.sources import tables

COMMITS = "_commits"

# The stored audit log carries the version that wrote each entry.
AUDIT_LOG_VERSIONED = StructType(
    list(schema.AUDIT_LOG.fields) + [StructField("version", StringType(), True)])

# Stamp and user of changes made by the registered example jobs.
EXAMPLE_NOW = dt.datetime(2026, 5, 1, 0, 0, 0)
EXAMPLE_USER = "fraud_ops"


@dataclass
class Change:
    """What a change makes of the table: its new rows (None leaves them) and an entry for each affected row.

    Entries are stored with the version as they are; `to_log` turns them into those of the audit log.
    """

    entries: DataFrame
    rows: DataFrame | None = None
    to_log: Callable[[DataFrame], DataFrame] = lambda entries: entries
    others: dict[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A transactions table fed by loads, whose corrected versions and audit log live under `root`."""

    root: str

    @property
    def audit_root(self) -> str:
        return f"{self.root}/audit_log"

    def _commits(self, spark: SparkSession) -> tuple[int, list[tuple[str, str]]]:
        """Number of the newest commit; then name and rows' folder of each version, of which the first is the loads' own."""
        number, text = storage.latest(spark, f"{self.root}/{COMMITS}")
        return number, [tuple(line.split("\t", 1)) for line in (text or "").splitlines()]

    def exists(self, spark: SparkSession) -> bool:
        return self._commits(spark)[0] > 0

    def changes(self, spark: SparkSession) -> list[str]:
        """Folders of the committed changes, oldest first."""
        return [f"{self.root}/{name}" for name, _ in self._commits(spark)[1][1:]]

    def create(self, spark: SparkSession, loads: TablePaths) -> None:
        """Start the history with the loads at `loads`, present and future."""
        if not storage.publish_next(spark, f"{self.root}/{COMMITS}", 0, f"loads\t{loads.root}\n"):
            raise ValueError(f"{self.root} already has versions")

    def _existing(self, spark: SparkSession) -> tuple[int, list[tuple[str, str]]]:
        number, commits = self._commits(spark)
        if not commits:
            raise ValueError(f"{self.root} has no committed version")
        return number, commits

    def _rows(self, spark: SparkSession, commits: list[tuple[str, str]], loads: DataFrame | None = None) -> DataFrame:
        """Rows of the last of `commits` and of the loads that it hasn't taken in, of all loads or of those in `loads`."""
        paths, folder = TablePaths(commits[0][1]), commits[-1][1]
        loads = read_load_log(spark, paths) if loads is None else loads
        if len(commits) == 1 or folder == paths.root:
            return read_transactions(spark, paths, loads)
        later = loads.join(spark.read.parquet(f"{folder}/loads"), "load_id", "left_anti")
        return spark.read.schema(schema.TRANSACTIONS).parquet(f"{folder}/transactions").union(read_transactions(spark, paths, later))

    def table(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, self._existing(spark)[1])

    def audit_log(self, spark: SparkSession) -> DataFrame:
        """Entries of committed versions only."""
        committed = spark.createDataFrame([(name,) for name, _ in self._commits(spark)[1]], "version string")
        log = storage.read_parquet_or_empty(spark, self.audit_root, AUDIT_LOG_VERSIONED)
        return log.join(F.broadcast(committed), "version", "left_semi").select(*[f.name for f in schema.AUDIT_LOG.fields])

    def change(self, spark: SparkSession, build: Callable[[DataFrame], Change]) -> str:
        """Apply `build` to the table's rows and commit what it makes of them; returns the version's folder.

        `build` is called again, with the newer rows, if another change commits first.
        """
        while True:
            number, commits = self._existing(spark)
            name, path = storage.new_version(self.root)
            read_load_log(spark, TablePaths(commits[0][1])).select("load_id").write.parquet(f"{path}/loads")
            made = build(self._rows(spark, commits, spark.read.parquet(f"{path}/loads")))
            made.entries.write.parquet(f"{path}/entries")
            for label, df in made.others.items():
                df.write.parquet(f"{path}/{label}")
            if made.rows is not None:
                made.rows.write.parquet(f"{path}/transactions")
            entries = made.to_log(spark.read.parquet(f"{path}/entries"))
            first_id = storage.reserve_ids(spark, f"{self.root}/_audit_ids", entries)
            audit.to_audit_rows(entries, first_id).write.parquet(f"{self.audit_root}/version={name}")
            folder = commits[-1][1] if made.rows is None else path
            text = "".join(f"{n}\t{p}\n" for n, p in [*commits, (name, folder)])
            if storage.publish_next(spark, f"{self.root}/{COMMITS}", number, text):
                return path


def update(spark: SparkSession, store: VersionedTable, condition: Column,
           assignments: dict[str, Column], now: dt.datetime, user: str) -> str:
    """Audited UPDATE of the current table; returns the new version's folder."""
    def build(tx: DataFrame) -> Change:
        rows, entries = audit.audited_update(tx, condition, assignments, now, user)
        return Change(entries, rows)
    return store.change(spark, build)


def delete(spark: SparkSession, store: VersionedTable, condition: Column,
           now: dt.datetime, user: str) -> str:
    """Audited DELETE from the current table; returns the new version's folder."""
    def build(tx: DataFrame) -> Change:
        rows, entries = audit.audited_delete(tx, condition, now, user)
        return Change(entries, rows)
    return store.change(spark, build)


def apply_change_requests(spark: SparkSession, store: VersionedTable, requests: DataFrame,
                          now: dt.datetime, user: str | None = None) -> str:
    """Merge analyst change requests into the current table, auditing every affected row.

    Entries name who requested the change; `user`, by default the one running the job, stands in for nobody.
    """
    def build(tx: DataFrame) -> Change:
        # Read three times: for the entries, the new rows and the quarantine.
        _, staging = storage.new_version(f"{store.root}/_plans")
        audit.plan_requests(tx, requests).write.parquet(staging)
        planned = spark.read.parquet(staging)
        return Change(audit.correction_entries(tx, planned, user), audit.corrected_table(tx, planned), logged,
                      {"quarantine": audit.quarantined_requests(planned)})

    def logged(entries: DataFrame) -> DataFrame:
        return entries.select("operation", "image", F.lit(now).cast("timestamp_ntz").alias("changed_at"), "changed_by")
    return store.change(spark, build)


# -- jobs over a tables folder -------------------------------------------------

def _loaded_store(spark: SparkSession, tables_dir: str) -> VersionedTable:
    root = new_run_dir(spark, "corrections")
    paths = TablePaths(f"{root}/load")
    load_extract(spark, tables.raw_lines(spark, tables_dir), paths, source=tables_dir)
    store = VersionedTable(f"{root}/table")
    store.create(spark, paths)
    return store


def _corrections_run(spark: SparkSession, tables_dir: str) -> tuple[VersionedTable, str]:
    store = _loaded_store(spark, tables_dir)
    version = apply_change_requests(spark, store, tables.change_requests(spark, tables_dir),
                                    EXAMPLE_NOW)
    return store, version


TX_COLUMNS = ("source_row", "step", "type", "amount", "name_orig", "balance_orig_before",
              "balance_orig_after", "name_dest", "balance_dest_before", "balance_dest_after",
              "is_fraud", "is_flagged_fraud", "balance_delta", "risk_tier")


def audited_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every change request to a freshly loaded table; return the audit entries."""
    _, version = _corrections_run(spark, tables_dir)
    entries = spark.read.parquet(f"{version}/entries")
    return entries.select("change_id", "operation", "image.source_row", "image.amount",
                          "image.is_fraud", "image.is_flagged_fraud", "image.balance_delta",
                          "image.risk_tier")


def corrected_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions table after merging every change request."""
    store, _ = _corrections_run(spark, tables_dir)
    return store.table(spark).select(*TX_COLUMNS)


def change_request_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change requests that affected no row, with the reason."""
    _, version = _corrections_run(spark, tables_dir)
    return spark.read.parquet(f"{version}/quarantine")


def audit_activity_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who changed how much of a freshly loaded table through the change requests."""
    _, version = _corrections_run(spark, tables_dir)
    return audit.activity_by_user(spark.read.parquet(f"{version}/entries"))


def stale_risk_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected transactions whose stored risk tier no longer fits them."""
    store, _ = _corrections_run(spark, tables_dir)
    return audit.stale_risk_tiers(store.table(spark))


def contradictory_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records for which analysts requested different values of one field."""
    return audit.contradictory_corrections(tables.change_requests(spark, tables_dir))


def correction_kpi_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type: rows, fraud rows and volume before and after the corrections."""
    store, _ = _corrections_run(spark, tables_dir)
    before = (read_transactions(spark, TablePaths(store.root.rsplit("/", 1)[0] + "/load"))
              .groupBy("type").agg(F.count(F.lit(1)).alias("count_before"),
                                   F.sum(F.col("is_fraud").cast("bigint")).alias("fraud_before"),
                                   F.sum("amount").alias("volume_before")))
    after = (store.table(spark)
             .groupBy("type").agg(F.count(F.lit(1)).alias("count_after"),
                                  F.sum(F.col("is_fraud").cast("bigint")).alias("fraud_after"),
                                  F.sum("amount").alias("volume_after")))
    both = before.join(after, "type", "left")
    return both.select(
        "type", "count_before",
        F.coalesce(F.col("count_after"), F.lit(0)).cast("bigint").alias("count_after"),
        F.coalesce(F.col("fraud_before"), F.lit(0)).cast("bigint").alias("fraud_before"),
        F.coalesce(F.col("fraud_after"), F.lit(0)).cast("bigint").alias("fraud_after"),
        F.col("volume_before").cast("decimal(28,2)").alias("volume_before"),
        F.coalesce(F.col("volume_after"), F.lit(0)).cast("decimal(28,2)").alias("volume_after"))


def _entry_view(entries: DataFrame, presence: str) -> DataFrame:
    return entries.select("image.source_row", "operation", presence, "image.amount",
                          "image.is_fraud", "image.is_flagged_fraud", "image.risk_tier",
                          "changed_at", "changed_by")


def flag_condition() -> Column:
    """Example UPDATE condition: every 97th source record."""
    return F.col("source_row") % 97 == 0


def removal_condition() -> Column:
    """Example DELETE condition: every 101st source record."""
    return F.col("source_row") % 101 == 0


def audited_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every 97th source record as flagged fraud, audited; return the entries."""
    store = _loaded_store(spark, tables_dir)
    version = update(spark, store, flag_condition(), {"is_flagged_fraud": F.lit(True)},
                     EXAMPLE_NOW, EXAMPLE_USER)
    return _entry_view(spark.read.parquet(f"{version}/entries"), "old_image_present")


def audited_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete every 101st source record, audited; return the entries."""
    store = _loaded_store(spark, tables_dir)
    version = delete(spark, store, removal_condition(), EXAMPLE_NOW, EXAMPLE_USER)
    return _entry_view(spark.read.parquet(f"{version}/entries"), "new_image_present")


def audit_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the example update's entries, then the example delete's (both taken
    on the loaded table) to an empty audit log, and read the log back."""
    store = _loaded_store(spark, tables_dir)
    changes = (lambda tx: audit.audited_update(tx, flag_condition(), {"is_flagged_fraud": F.lit(True)}, EXAMPLE_NOW, EXAMPLE_USER),
               lambda tx: audit.audited_delete(tx, removal_condition(), EXAMPLE_NOW, EXAMPLE_USER))
    for made in changes:
        store.change(spark, lambda tx, made=made: Change(made(tx)[1]))
    return store.audit_log(spark)
