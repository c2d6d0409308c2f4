"""Builders of small extract tables for tests."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerwatch.config import CSV_FIELDS

RAW_SCHEMA = StructType([StructField("source_row", LongType(), True),
                         StructField("file_name", StringType(), True)]
                        + [StructField(c, StringType(), True) for c in CSV_FIELDS])


def line(source_row, step="1", type_="TRANSFER", amount="100.00", name_orig="C1",
         ob="100.00", nb="0.00", name_dest="C2", od="0.00", nd="100.00",
         fraud="0", flagged="0", file_name="f1.csv"):
    return (source_row, file_name, step, type_, amount, name_orig, ob, nb, name_dest, od, nd,
            fraud, flagged)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
