"""Staging model and the payment fact.

Both are narrow, row-by-row projections: no shuffle, and the single filter
(``timestamp IS NOT NULL``) reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import columns as C
from paylake.functions.schemas import FACT_COLUMNS, RAW_COLUMNS


def safe_cast_columns(df: DataFrame) -> DataFrame:
    """Cast both amounts to double and the flag to bigint; failures give NULL.

    A no-op on the typed raw table; it matters when raw columns arrive as text.
    """
    return (df
            .withColumn("amount_received", F.col("amount_received").try_cast("double"))
            .withColumn("amount_paid", F.col("amount_paid").try_cast("double"))
            .withColumn("is_laundering", F.col("is_laundering").try_cast("bigint")))


def stg_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows that have a timestamp, with ``timestamp`` renamed
    ``transaction_ts`` and the payment format trimmed and upper-cased.

    Nothing is de-duplicated; negative or NaN amounts and odd flags pass
    through unchanged; banks, accounts and currencies keep their spelling.
    Columns named in ``keep`` (such as lineage columns) are passed through.
    """
    typed = safe_cast_columns(raw.select(*RAW_COLUMNS, *keep))
    return (typed
            .where(F.col("timestamp").isNotNull())
            .select(
                F.col("timestamp").alias("transaction_ts"),
                "from_bank", "from_account", "to_bank", "to_account",
                "amount_received", "receiving_currency", "amount_paid",
                "payment_currency",
                C.normalize_format("payment_format").alias("payment_format"),
                "is_laundering", *keep))


def fact_rows(staging: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The sixteen-column payment fact: one row per staging row.

    Adds the surrogate key, the UTC date, hour and weekday, and the value
    tier.  Amounts are summed across currencies downstream without any
    conversion; there is no rate table.
    """
    ts = F.col("transaction_ts")
    return staging.select(
        C.surrogate_key(ts, "from_account", "to_account", "amount_paid").alias("transaction_id"),
        ts.alias("transaction_ts"),
        C.utc_date(ts).alias("transaction_date"),
        C.utc_hour(ts).alias("transaction_hour"),
        C.day_of_week(ts).alias("day_of_week"),
        "from_bank", "to_bank", "from_account", "to_account",
        "payment_currency", "receiving_currency", "amount_paid",
        "amount_received", "payment_format", "is_laundering",
        C.value_tier("amount_paid").alias("value_tier"),
        *keep,
    )


def fact_from_raw(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage and key raw rows in one projection, keeping ``keep`` columns."""
    return fact_rows(stg_transactions(raw, keep), keep).select(*FACT_COLUMNS, *keep)
