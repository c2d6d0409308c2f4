"""The reporting job end to end: load, correct, rescore, publish KPIs.

Each stage records its completion in a stage log under the job's folder. Run
again with the same folder after a failure, the job skips finished stages and
resumes with the first unfinished one. A stage that had committed its result
but not yet its completion finds that commit and keeps it, so a rerun gives the
same result as an uninterrupted run, wherever the job was stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schema
from ledgerwatch.operators import scoring
from ledgerwatch.plans import storage
from ledgerwatch.plans.load import TablePaths, load_extract
from ledgerwatch.plans.mutations import VersionedTable, apply_change_requests
from ledgerwatch.plans.snapshots import refresh_kpis
from ledgerwatch.session import new_run_dir
from ledgerwatch.sources import tables

STAGES = ("load", "corrections", "scores", "kpis")
STAGE_LOG = "_STAGES"


def _finished(spark: SparkSession, root: str) -> dict[str, int]:
    text = storage.latest(spark, f"{root}/{STAGE_LOG}")[1] or ""
    done = {}
    for line in text.splitlines():
        if line.strip():
            name, rows = line.split("\t")
            done[name] = int(rows)
    return done


def _mark(spark: SparkSession, root: str, done: dict[str, int]) -> None:
    storage.publish(spark, f"{root}/{STAGE_LOG}", "".join(f"{k}\t{v}\n" for k, v in done.items()))


def run_reporting(spark: SparkSession, tables_dir: str, root: str, now: dt.datetime,
                  user: str = "fraud_ops") -> DataFrame:
    """Run (or resume) every stage under `root`; returns (stage, rows) per stage."""
    done = _finished(spark, root)
    paths = TablePaths(f"{root}/load")
    store = VersionedTable(f"{root}/table")
    if "load" not in done:
        loaded = storage.read_parquet_or_empty(spark, paths.load_log, schema.LOAD_LOG).agg(F.sum("rows_loaded")).first()[0]
        if loaded is None:
            loaded = load_extract(spark, tables.raw_lines(spark, tables_dir), paths, now=now,
                                  source=tables_dir).rows_loaded
        done["load"] = int(loaded)
        _mark(spark, root, done)
    if "corrections" not in done:
        if not store.exists(spark):
            store.create(spark, paths)
        version = next(iter(store.changes(spark)), None) or apply_change_requests(
            spark, store, tables.change_requests(spark, tables_dir), now, user)
        done["corrections"] = spark.read.parquet(f"{version}/entries").count()
        _mark(spark, root, done)
    if "scores" not in done:
        scores_path = f"{root}/account_scores"
        scoring.account_risk_scores(store.table(spark)).write.mode("overwrite").parquet(scores_path)
        done["scores"] = spark.read.parquet(scores_path).count()
        _mark(spark, root, done)
    if "kpis" not in done:
        status = refresh_kpis(spark, store.table(spark), f"{root}/kpi_snapshots", now, force=True)
        done["kpis"] = int(status.agg(F.sum("row_count")).collect()[0][0] or 0)
        _mark(spark, root, done)
    return spark.createDataFrame([(s, done[s]) for s in STAGES], "stage string, rows bigint")


def end_to_end_fraud_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh run of the whole reporting job over the extract tables."""
    return run_reporting(spark, tables_dir, new_run_dir(spark, "reporting"),
                         dt.datetime(2026, 5, 1))
