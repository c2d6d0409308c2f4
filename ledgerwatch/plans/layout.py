"""The transactions table laid out for cheap access by type, account, label, tier and step.

The table is partitioned by type (one folder per type) and bucketed by name_orig,
with the rows of each file in order of fraud label, risk tier and step, so that:
  * a query on one type reads only that type's folder (partition pruning);
  * a lookup of one sender reads only its bucket's files (bucket pruning);
  * grouping or joining by sender needs no shuffle (bucketed scan);
  * fraud rows, and those of one tier, stand together, so the minima and maxima
    of all other row groups rule these out;
  * a lookup of a receiver skips the row groups whose Bloom filter lacks it.
The number of buckets follows the number of rows.

Before writing, rows are range-partitioned on (bucket, step). Sampling sizes
the ranges, so an account holding a large share of all rows is split across
several writer tasks instead of one, and each task writes few bucket files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.lines import TRANSACTION_COLUMNS
from ledgerwatch.session import new_run_dir


# Rows of a bucket, at most about; tables have 8 buckets at least and 65,536 at most.
BUCKET_ROWS = 1_000_000
# Bytes of a row group: small enough that fraud rows fill few of a file's.
ROW_GROUP_BYTES = 8_000_000


def bucket_number(rows: int) -> int:
    """Buckets for a table of so many rows: a power of two, so that tables of different size still join by bucket."""
    return min(max(1 << (rows // BUCKET_ROWS).bit_length(), 8), 1 << 16)


def bucket_of(col: str, buckets: int) -> F.Column:
    """The bucket Spark's bucketed writer assigns: pmod(murmur3(col), buckets)."""
    return F.pmod(F.hash(F.col(col)), F.lit(buckets))


def write_clustered(tx: DataFrame, path: str, buckets: int | None = None, table: str | None = None,
                    write_tasks: int | None = None, row_group_bytes: int = ROW_GROUP_BYTES) -> str:
    """Write `tx` partitioned by type, bucketed by name_orig, sorted by fraud label, tier and step.

    Registers the table in the session catalog under `table` (a fresh name by
    default) with its data at `path`, and returns the table name.
    """
    buckets = bucket_number(tx.count()) if buckets is None else buckets
    if buckets < 1:
        raise ValueError("buckets must be positive")
    spark = tx.sparkSession
    table = table or f"transactions_clustered_{uuid.uuid4().hex[:10]}"
    tasks = write_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = tx.repartitionByRange(tasks, bucket_of("name_orig", buckets), F.col("step"))
    (spread.write.format("parquet")
     .partitionBy("type")
     .bucketBy(buckets, "name_orig")
     .sortBy("is_fraud", "risk_tier", "step")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.bloom.filter.enabled#name_dest", True)
     .option("parquet.bloom.filter.expected.ndv#name_dest", row_group_bytes // 100)
     .option("path", path)
     .mode("errorifexists")
     .saveAsTable(table))
    return table


def read_clustered(spark: SparkSession, table: str) -> DataFrame:
    """The laid-out table, with columns in the transactions order."""
    return spark.table(table).select(*[c for c in spark.table(table).columns
                                       if c in TRANSACTION_COLUMNS or c in ("id", "loaded_at")])


def account_transactions(spark: SparkSession, table: str, account: str) -> DataFrame:
    """Every row `account` sent, exact text match; reads only that account's bucket."""
    return read_clustered(spark, table).where(F.col("name_orig") == F.lit(account))


def clustered_transactions_layout(spark: SparkSession, tables_dir: str,
                                  buckets: int | None = None) -> DataFrame:
    """Write the extract's transactions in the clustered layout and read it back."""
    from ledgerwatch.plans.reporting import loaded_transactions

    tx = loaded_transactions(spark, tables_dir)
    table = write_clustered(tx, new_run_dir(spark, "clustered"), buckets)
    return read_clustered(spark, table).select(*TRANSACTION_COLUMNS)


def account_transactions_lookup(spark: SparkSession, tables_dir: str,
                                account: str | None = None, buckets: int | None = None) -> DataFrame:
    """Lay the transactions out, then fetch one account's rows (by default the busiest sender)."""
    from ledgerwatch.plans.reporting import loaded_transactions, most_active_sender

    tx = loaded_transactions(spark, tables_dir)
    if account is None:
        account = most_active_sender(tx) or ""
    table = write_clustered(tx, new_run_dir(spark, "clustered"), buckets)
    return account_transactions(spark, table, account).select(*TRANSACTION_COLUMNS)


def underrated_fraud(rows: DataFrame) -> DataFrame:
    """Fraud rows that the risk tiers don't call HIGH."""
    return rows.where(F.col("is_fraud") & (F.col("risk_tier") != "HIGH"))


def underrated_fraud_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay the transactions out, then fetch the fraud that the risk tiers underrate."""
    from ledgerwatch.plans.reporting import loaded_transactions

    table = write_clustered(loaded_transactions(spark, tables_dir), new_run_dir(spark, "clustered"))
    return underrated_fraud(read_clustered(spark, table)).select(*TRANSACTION_COLUMNS)
