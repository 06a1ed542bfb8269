"""Schemas of the raw table, staging and the built models."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, LongType, StringType, StructField,
    StructType, TimestampType,
)

# The eleven raw payment columns, in CSV field order.
RAW_COLUMNS = [
    "timestamp", "from_bank", "from_account", "to_bank", "to_account",
    "amount_received", "receiving_currency", "amount_paid",
    "payment_currency", "payment_format", "is_laundering",
]

RAW_TYPES = {
    "timestamp": TimestampType(),
    "from_bank": StringType(),
    "from_account": StringType(),
    "to_bank": StringType(),
    "to_account": StringType(),
    "amount_received": DoubleType(),
    "receiving_currency": StringType(),
    "amount_paid": DoubleType(),
    "payment_currency": StringType(),
    "payment_format": StringType(),
    "is_laundering": LongType(),
}

RAW_SCHEMA = StructType([StructField(c, RAW_TYPES[c], True) for c in RAW_COLUMNS])

RAW_WITH_DATE_SCHEMA = StructType(
    RAW_SCHEMA.fields + [StructField("ingestion_date", DateType(), True)])

STAGING_COLUMNS = ["transaction_ts"] + RAW_COLUMNS[1:]

FACT_COLUMNS = [
    "transaction_id", "transaction_ts", "transaction_date", "transaction_hour",
    "day_of_week", "from_bank", "to_bank", "from_account", "to_account",
    "payment_currency", "receiving_currency", "amount_paid", "amount_received",
    "payment_format", "is_laundering", "value_tier",
]

# Columns the fact is clustered by within each date partition.
FACT_CLUSTER_COLUMNS = ["from_bank", "to_bank", "payment_currency"]

DAILY_COLUMNS = [
    "transaction_date", "bank_code", "currency_code", "total_transactions",
    "total_amount_paid", "total_amount_received", "avg_transaction_amount",
]

CHECK_RESULT_SCHEMA = StructType([
    StructField("expectation", StringType()),
    StructField("column_name", StringType()),
    StructField("element_count", LongType()),
    StructField("unexpected_count", LongType()),
    StructField("unexpected_percent", DoubleType()),
    StructField("min_value", DoubleType()),
    StructField("max_value", DoubleType()),
    StructField("success", BooleanType()),
])
