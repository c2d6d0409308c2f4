"""Batch load of extract lines into the transactions table.

One load is a single pass over the input and no shuffle: every line is typed,
classified and enriched once, and written to a folder of the load's own,
partitioned by outcome. Accepted lines land in `outcome=loaded`; those of all
loads are the transactions table. Rejected and refused lines land beside them with
the rule or refusals that stopped them and their original text (the quarantine).
`observe` counts rows, fraud rows and stopped lines during that same write. A load
then writes its row of the load log, which also holds the running totals used to
verify the table without rescanning it (`verify_table` rescans when wanted).

The load-log row is the commit: readers see the rows of logged loads only, so a
load that breaks off midway is undone by never being logged. Loads may run side by
side: each reserves a range of ids before it writes, and no two write to one folder.
`load_files` writes the loads of many files in one job and then commits them one by one.
A catalog table over the loads has a partition for each, added at the commit.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerwatch import schema
from ledgerwatch.config import DEFAULT_TIERS, TierRules
from ledgerwatch.operators import lines
from ledgerwatch.operators import quality
from ledgerwatch.plans import catalog, storage
from ledgerwatch.session import line_writes


@dataclass(frozen=True)
class TablePaths:
    """Where a transactions table and its companions live."""

    root: str

    @property
    def loads(self) -> str:
        return f"{self.root}/loads"

    @property
    def load_log(self) -> str:
        return f"{self.root}/load_log"

    @property
    def ids(self) -> str:
        return f"{self.root}/_ids"


@dataclass(frozen=True)
class LoadReport:
    load_id: str
    rows_loaded: int
    fraud_loaded: int
    lines_quarantined: int
    table_rows: int
    table_fraud_rows: int | None


def append_by_name(df: DataFrame, path: str, target: "schema.StructType") -> None:
    """Append `df` to the Parquet table at `path`, matching columns by name.

    Columns the batch lacks become NULL of the table's type; extra columns are
    ignored; the written column order is always the table's.
    """
    present = set(df.columns)
    cols = [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields]
    df.select(*cols).write.mode("append").parquet(path)


def strict_guard(classified: DataFrame) -> DataFrame:
    """Fail the job on the first valid line the table would refuse."""
    refused = F.col("reject_reason").isNull() & (F.size("violations") > 0)
    message = F.concat(F.lit("schema violation in source_row "),
                       F.coalesce(F.col("source_row").cast("string"), F.lit("NULL")),
                       F.lit(": "), F.array_join("violations", ","))
    # The guard replaces `violations`, which every load reads to decide each line's outcome,
    # so the check cannot be pruned away.
    return classified.withColumn(
        "violations", F.when(refused, F.raise_error(message)).otherwise(F.col("violations")))


_LOGGED = StructType([f for f in schema.LOAD_LOG.fields if f.name != "load_id"])


def _lines_with_outcome(raw: DataFrame, first_id: int, now: dt.datetime, strict: bool, rules: TierRules) -> DataFrame:
    """Each extract line as it is stored: typed and enriched, with its outcome and, unless it is loaded, its text."""
    classified = lines.classify_lines(raw, keep_line=True)
    if strict:
        classified = strict_guard(classified)
    outcome = (F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
               .when(F.size("violations") > 0, F.lit("refused"))
               .otherwise(F.lit("loaded")))
    enriched = lines.with_defaults(
        lines.to_canonical(classified, rules,
                           carry=("file_name", "reject_reason", "violations", "line")),
        first_id, now)
    return enriched.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.TRANSACTIONS.fields],
        F.col("file_name"), F.col("reject_reason"), F.col("violations"),
        F.when(~loaded_line(), F.col("line")).alias("line"),
        outcome.alias("outcome"))


def _refresh_views(spark: SparkSession) -> None:
    """Views over the table keep a list of its files; they see the new ones from here on."""
    for view in spark.catalog.listTables():
        if view.isTemporary:
            spark.catalog.refreshTable(view.name)


def load_extract(spark: SparkSession, raw: DataFrame, paths: TablePaths,
                 now: dt.datetime | None = None, strict: bool = False,
                 rules: TierRules = DEFAULT_TIERS, source: str | None = None,
                 accept: Callable[[dict], None] | None = None, table: str | None = None) -> LoadReport:
    """Validate, refuse, enrich and append `raw` extract lines to the table at `paths`.

    `accept` is called once all rows are written and before they are committed, with the
    counts of rows, fraud rows and stopped lines. An error that it raises, like any other
    failure of the load, reaches the caller and leaves the table as it was. `table` names a
    catalog table made by `catalog.create_loads_table`, which then shows the new rows too.
    """
    now = now or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    load_id = uuid.uuid4().hex
    first_id = storage.reserve_ids(spark, paths.ids, raw)

    loaded = F.col("outcome") == "loaded"
    written = Observation("load")
    rows = _lines_with_outcome(raw, first_id, now, strict, rules).observe(
        written,
        F.count_if(loaded).alias("rows"),
        F.coalesce(F.sum(F.when(loaded, F.col("is_fraud").cast("bigint"))), F.lit(0)).alias("fraud"),
        F.max(F.when(loaded, F.col("id"))).alias("max_id"),
        F.count_if(~loaded).alias("stopped"))
    with line_writes(spark):
        rows.write.partitionBy("outcome").parquet(f"{paths.loads}/load_id={load_id}")

    got = written.get
    if accept:
        accept({k: int(got[k]) for k in ("rows", "fraud", "stopped")})
    log_row = [(first_id, got["max_id"], int(got["rows"]), int(got["fraud"]), now, source)]
    spark.createDataFrame(log_row, _LOGGED).coalesce(1).write.parquet(f"{paths.load_log}/load_id={load_id}")
    if table:
        catalog.add_loads(spark, table, paths)

    _refresh_views(spark)
    totals = read_load_log(spark, paths).agg(
        F.sum("rows_loaded").alias("rows"), F.sum("fraud_loaded").alias("fraud")).collect()[0]
    table_rows = int(totals["rows"] or 0)
    return LoadReport(load_id, int(got["rows"]), int(got["fraud"]), int(got["stopped"]),
                      table_rows, int(totals["fraud"]) if table_rows else None)


def load_files(spark: SparkSession, raw: DataFrame, paths: TablePaths,
               now: dt.datetime | None = None, rules: TierRules = DEFAULT_TIERS,
               accept: Callable[[str, dict], None] | None = None) -> int:
    """Load each file of `raw` as a load of its own, in binary order of file name; returns their number.

    The rows of all files are typed and written in one job. Then one load after the other is
    committed. `accept` is called before each commit with the file's name and its counts of rows,
    fraud rows and stopped lines. An error that it raises reaches the caller: loads committed
    before it stay, this one and all later ones leave no trace in the table.
    """
    now = now or dt.datetime.now(dt.UTC).replace(tzinfo=None)
    run = uuid.uuid4().hex
    staged = f"{paths.root}/staged/{run}"
    first_id = storage.reserve_ids(spark, paths.ids, raw)
    rows = _lines_with_outcome(raw, first_id, now, False, rules)
    with line_writes(spark):
        # A file's lines go to one task, or to several if they are very many.
        (rows.withColumn("load_id", F.md5(F.concat_ws("/", F.lit(run), "file_name"))).hint("rebalance", "load_id")
         .write.partitionBy("load_id", "outcome").parquet(f"{staged}/loads"))

    loaded = F.col("outcome") == "loaded"
    log = spark.read.parquet(f"{staged}/loads").groupBy("load_id").agg(
        F.lit(first_id).cast("bigint").alias("first_id"), F.max(F.when(loaded, F.col("id"))).alias("max_id"),
        F.count_if(loaded).alias("rows_loaded"), F.count_if(loaded & F.col("is_fraud")).alias("fraud_loaded"),
        F.lit(now).cast("timestamp_ntz").alias("loaded_at"), F.first("file_name").alias("source"),
        F.count_if(~loaded).alias("stopped")).persist()
    try:
        log.select("load_id", *_LOGGED.names).repartition("load_id").write.partitionBy("load_id").parquet(f"{staged}/load_log")
        loads = log.select("load_id", "source", "rows_loaded", "fraud_loaded", "stopped").orderBy("source").collect()
    finally:
        log.unpersist()
    try:
        for load in loads:
            if accept:
                accept(load["source"], {"rows": load["rows_loaded"], "fraud": load["fraud_loaded"], "stopped": load["stopped"]})
            for part, target in (("loads", paths.loads), ("load_log", paths.load_log)):
                storage.move(spark, f"{staged}/{part}/load_id={load['load_id']}", f"{target}/load_id={load['load_id']}")
    finally:
        _refresh_views(spark)
    return len(loads)


def loaded_line() -> F.Column:
    """True for a line the table accepts (no failed rule, no refusal)."""
    return F.col("reject_reason").isNull() & (F.size("violations") == 0)


def read_load_log(spark: SparkSession, paths: TablePaths) -> DataFrame:
    """One row per committed load."""
    return storage.read_parquet_or_empty(spark, paths.load_log, schema.LOAD_LOG)


def _committed_lines(spark: SparkSession, paths: TablePaths, fields: StructType, loads: DataFrame | None) -> DataFrame:
    """Lines of the committed loads, or of those in `loads` (load_id), with their outcome."""
    stored = StructType([*fields.fields, StructField("load_id", StringType()), StructField("outcome", StringType())])
    loads = read_load_log(spark, paths) if loads is None else loads
    return storage.read_parquet_or_empty(spark, paths.loads, stored).join(loads.select("load_id"), "load_id", "left_semi")


def read_transactions(spark: SparkSession, paths: TablePaths, loads: DataFrame | None = None) -> DataFrame:
    """The rows of all committed loads, or of those in `loads` (load_id)."""
    rows = _committed_lines(spark, paths, schema.TRANSACTIONS, loads).where("outcome = 'loaded'")
    return rows.select(*[f.name for f in schema.TRANSACTIONS.fields])


def read_quarantine(spark: SparkSession, paths: TablePaths) -> DataFrame:
    """Rejected and refused lines of every committed load, with their reasons and text."""
    fields = StructType([f for f in schema.QUARANTINE.fields if f.name != "load_id"])
    lines = _committed_lines(spark, paths, fields, None).where("outcome != 'loaded'")
    return lines.select(*[f.name for f in schema.QUARANTINE.fields])


def verify_table(spark: SparkSession, paths: TablePaths) -> DataFrame:
    """Rescan the table: its row count and fraud rows (fraud NULL when empty)."""
    return quality.load_verification(read_transactions(spark, paths))


def check_constraints(spark: SparkSession, table: DataFrame, duplicates_path: str) -> DataFrame:
    """Rows of `table` that break each table constraint; duplicate ids are listed at `duplicates_path`."""
    quality.duplicate_ids(table).write.parquet(duplicates_path)
    return quality.constraint_violations(table, spark.read.parquet(duplicates_path))


__all__ = ["LoadReport", "TablePaths", "append_by_name", "check_constraints", "load_extract",
           "load_files", "read_load_log", "read_quarantine", "read_transactions", "verify_table"]


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole extract into a new, empty transactions table and read it back."""
    from ledgerwatch.session import new_run_dir
    from ledgerwatch.sources.tables import raw_lines

    paths = TablePaths(new_run_dir(spark, "load"))
    load_extract(spark, raw_lines(spark, tables_dir), paths, source=tables_dir)
    return read_transactions(spark, paths)


def load_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole extract into a new table, then count its rows and fraud rows."""
    from ledgerwatch.session import new_run_dir
    from ledgerwatch.sources.tables import raw_lines

    paths = TablePaths(new_run_dir(spark, "load"))
    load_extract(spark, raw_lines(spark, tables_dir), paths, source=tables_dir)
    return verify_table(spark, paths)
