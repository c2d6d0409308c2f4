"""Schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)

TRANSACTIONS = StructType([
    StructField("id", LongType(), False),
    StructField("source_row", LongType(), True),
    StructField("step", IntegerType(), False),
    StructField("type", StringType(), False),
    StructField("amount", MONEY, False),
    StructField("name_orig", StringType(), False),
    StructField("balance_orig_before", MONEY, True),
    StructField("balance_orig_after", MONEY, True),
    StructField("name_dest", StringType(), False),
    StructField("balance_dest_before", MONEY, True),
    StructField("balance_dest_after", MONEY, True),
    StructField("is_fraud", BooleanType(), False),
    StructField("is_flagged_fraud", BooleanType(), False),
    StructField("balance_delta", MONEY, True),
    StructField("risk_tier", StringType(), True),
    StructField("loaded_at", TimestampNTZType(), True),
])

AUDIT_LOG = StructType([
    StructField("audit_id", LongType(), False),
    StructField("table_name", StringType(), True),
    StructField("operation", StringType(), True),
    StructField("old_data", StringType(), True),
    StructField("new_data", StringType(), True),
    StructField("changed_at", TimestampNTZType(), True),
    StructField("changed_by", StringType(), True),
])

# Lines a load did not accept, with the rule or refusals that stopped them.
QUARANTINE = StructType([
    StructField("source_row", LongType(), True),
    StructField("file_name", StringType(), True),
    StructField("reject_reason", StringType(), True),
    StructField("violations", ArrayType(StringType()), True),
    StructField("line", StructType([StructField(c, StringType(), True) for c in (
        "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
        "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud")]), True),
    StructField("load_id", StringType(), True),
])

# One row per committed load of a transactions table.
LOAD_LOG = StructType([
    StructField("load_id", StringType(), False),
    StructField("first_id", LongType(), False),
    StructField("max_id", LongType(), True),
    StructField("rows_loaded", LongType(), False),
    StructField("fraud_loaded", LongType(), False),
    StructField("loaded_at", TimestampNTZType(), False),
    StructField("source", StringType(), True),
])
