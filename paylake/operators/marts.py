"""Dimensions and report tables built from the payment fact.

Every report is one ``groupBy().agg()``, which Spark plans as a partial
(map-side) aggregate, a shuffle of one row per group and partition, and a
final aggregate.  Groups are keyed by dates, hours, banks and currencies, so
the shuffled data is small however many payments there are, and a bank that
sends a third of all payments is pre-aggregated on every mapper before it
reaches its reducer.

Amounts are added across currencies without conversion: the data carries no
exchange rates.  NULL keys form their own group; sums and means skip NULL
amounts and a NaN amount makes its group's sum and mean NaN.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import columns as C


def dim_bank(staging: DataFrame) -> DataFrame:
    """Distinct sending bank codes; banks that only receive are absent."""
    return staging.select(F.col("from_bank").alias("bank_code")).distinct()


def dim_currency(staging: DataFrame) -> DataFrame:
    """Distinct payment currencies exactly as written."""
    return staging.select(F.col("payment_currency").alias("currency_code")).distinct()


def fact_transactions_daily(fact: DataFrame) -> DataFrame:
    """Per date, sending bank and payment currency: count, paid and received
    totals, and mean paid amount."""
    return (fact.groupBy(
                F.col("transaction_date"),
                F.col("from_bank").alias("bank_code"),
                F.col("payment_currency").alias("currency_code"))
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.sum("amount_paid").alias("total_amount_paid"),
                 F.sum("amount_received").alias("total_amount_received"),
                 F.avg("amount_paid").alias("avg_transaction_amount")))


def rpt_hourly_volume(fact: DataFrame) -> DataFrame:
    """Per date and hour: count, total and mean paid; empty hours have no row."""
    return (fact.groupBy("transaction_date", "transaction_hour", "day_of_week")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("amount_paid").alias("total_amount"),
                 F.avg("amount_paid").alias("avg_amount")))


def rpt_currency_flow(fact: DataFrame) -> DataFrame:
    """Per payment-to-receiving currency pair: count, both totals and the
    unweighted mean of per-payment exchange rates (zero-paid rows left out)."""
    paid, received = F.col("amount_paid"), F.col("amount_received")
    rate = F.when(paid.isNotNull() & received.isNotNull() & (paid != 0),
                  F.try_divide(received, paid))
    return (fact.groupBy(F.col("payment_currency").alias("source_currency"),
                         F.col("receiving_currency").alias("target_currency"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum(paid).alias("total_paid"),
                 F.sum(received).alias("total_received"),
                 F.avg(rate).alias("avg_exchange_rate")))


def rpt_bank_flow_matrix(fact: DataFrame) -> DataFrame:
    """Per ordered (sending, receiving) bank pair, in long form."""
    return (fact.groupBy("from_bank", "to_bank")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("amount_paid").alias("total_amount"),
                 F.avg("amount_paid").alias("avg_amount")))


def rpt_risk_summary(fact: DataFrame) -> DataFrame:
    """Per date, value tier and format: count, paid total, flagged count and
    flag rate in percent (rounded half up from the counts)."""
    flagged = F.count_if(F.col("is_laundering") == 1)
    return (fact.groupBy("transaction_date", "value_tier", "payment_format")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("amount_paid").alias("total_amount"),
                 flagged.alias("flagged_count"))
            .withColumn("flag_rate_pct", C.pct_half_up("flagged_count", "transaction_count")))


def rpt_daily_health(fact: DataFrame, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Per date: first and last hour, rows, exact distinct senders,
    receivers and payment currencies, and the report time ``as_of``."""
    report_time = (F.current_timestamp() if as_of is None
                   else F.lit(as_of).cast("timestamp"))
    return (fact.groupBy("transaction_date")
            .agg(F.min("transaction_hour").alias("earliest_hour"),
                 F.max("transaction_hour").alias("latest_hour"),
                 F.count(F.lit(1)).alias("record_count"),
                 F.count_distinct("from_bank").alias("unique_source_banks"),
                 F.count_distinct("to_bank").alias("unique_dest_banks"),
                 F.count_distinct("payment_currency").alias("unique_currencies"))
            .withColumn("report_generated_at", report_time))


def rpt_bank_daily_volume(daily: DataFrame) -> DataFrame:
    """Per date and sending bank: money sent, added over payment currencies."""
    return (daily.groupBy("transaction_date", "bank_code")
            .agg(F.sum("total_amount_paid").alias("daily_volume")))
