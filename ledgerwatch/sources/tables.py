"""Read the landed Parquet tables by name from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.session import spread_small_input

RAW_LINES = "txn_raw"
FILE_MANIFEST = "txn_files"
CHANGE_REQUESTS = "txn_changes"
SCORE_REQUESTS = "score_requests"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the tables folder, stored as `<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines as delivered: source_row, file_name and eleven text fields.

    Typing and validating the text is the costly part of every job, so a
    small extract is spread over all cores first.
    """
    return spread_small_input(read_table(spark, tables_dir, RAW_LINES))


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILE_MANIFEST)


def change_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CHANGE_REQUESTS)


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORE_REQUESTS)
