"""Payments in US dollars: conversion at the rate of the payment date, credits
at an unlisted rate, and accounts that pass money on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import columns as C
from paylake.functions.schemas import FACT_COLUMNS
from paylake.sources.tables import materialize

# A rate takes about 100 bytes of memory; a century of 10 currencies has fewer.
FEW_RATES = 500_000
USD_COLUMNS = ["amount_paid_usd", "amount_received_usd", "value_tier_usd"]


def is_finite(c: str) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return F.coalesce(F.abs(F.col(c)) < F.lit(float("inf")), F.lit(False))


def rates_in_force(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """``currency_code, day, rate`` for every currency and date of the fact.

    The latest valid rate on or before a date holds, however old.  Payments
    are reduced to their currencies and dates first, so the window sees at
    most one row per currency and day.
    """
    used = fact.select("transaction_date", F.explode(
        F.array("payment_currency", "receiving_currency")).alias("currency_code"))
    listed = rates.where(is_finite("usd_per_unit") & (F.col("usd_per_unit") > 0)
                         & F.col("rate_date").isNotNull())
    days = (used.select("currency_code", F.col("transaction_date").alias("day"),
                        F.lit(None).cast("double").alias("rate"))
            .unionByName(listed.select("currency_code", F.col("rate_date").alias("day"),
                                       F.col("usd_per_unit").alias("rate")))
            .groupBy("currency_code", "day").agg(F.max("rate").alias("rate")))
    until = Window.partitionBy("currency_code").orderBy("day")
    return (days.withColumn("rate", F.last("rate", ignorenulls=True).over(until))
            .where(F.col("rate").isNotNull()))


def with_rates(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Fact rows with ``paid_rate`` and ``received_rate``, NULL where none is listed.

    The rates in force are stored first.  Up to ``FEW_RATES`` of them are sent to
    every task, so that payments stay where they are.
    """
    known = materialize(rates_in_force(fact, rates))
    if known.count() <= FEW_RATES:
        known = F.broadcast(known)
    for currency, name in (("payment_currency", "paid_rate"), ("receiving_currency", "received_rate")):
        side = known.select(F.col("currency_code").alias(currency),
                            F.col("day").alias("transaction_date"), F.col("rate").alias(name))
        fact = fact.join(side, [currency, "transaction_date"], "left")
    return fact


def fact_in_usd(rated: DataFrame) -> DataFrame:
    """The fact's sixteen columns, both amounts in US dollars and the tier by dollars."""
    return (rated.withColumn("amount_paid_usd", F.col("amount_paid") * F.col("paid_rate"))
            .withColumn("amount_received_usd", F.col("amount_received") * F.col("received_rate"))
            .withColumn("value_tier_usd", C.value_tier("amount_paid_usd"))
            .select(*FACT_COLUMNS, *USD_COLUMNS))


def unrated_currencies(rated: DataFrame) -> DataFrame:
    """Currency texts without a rate on a payment's date, with the number of such payments."""
    missing = F.array_distinct(F.array(
        F.when(F.col("paid_rate").isNull(), F.col("payment_currency")),
        F.when(F.col("received_rate").isNull(), F.col("receiving_currency"))))
    return (rated.select(F.explode(missing).alias("currency_code"))
            .where(F.col("currency_code").isNotNull())
            .groupBy("currency_code").agg(F.count(F.lit(1)).alias("payment_count")))


def exchange_rate_breaks(rated: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Cross-currency payments credited more than ``tolerance`` off the listed rate.

    A difference of up to 0.01 is rounding to cents and never a break.
    """
    expected = F.col("amount_paid") * F.col("paid_rate") / F.col("received_rate")
    gap = F.abs(F.col("amount_received") - F.col("expected_received"))
    return (rated.where((F.col("payment_currency") != F.col("receiving_currency"))
                        & is_finite("amount_paid") & is_finite("amount_received"))
            .withColumn("expected_received", expected)
            .where((gap > F.abs("expected_received") * tolerance) & (gap > 0.01))
            .select("transaction_id", "transaction_ts", "from_bank", "to_bank", "payment_currency",
                    "receiving_currency", "amount_paid", "amount_received", "expected_received",
                    ((F.col("amount_received") - F.col("expected_received"))
                     * F.col("received_rate")).alias("difference_usd")))


def pass_through_accounts(usd: DataFrame, days: int = 3, least_usd: float = 10000.0,
                          low: float = 0.9, high: float = 1.1) -> DataFrame:
    """Accounts that send on what they receive in a day within ``days`` days.

    A record that landed again moves no money, so equal rows count once.
    Payments are summed per account and day before sent money is laid over the
    days it may answer, so that step grows with active days, not payments.
    """
    moved = usd.distinct().where(~F.col("from_account").eqNullSafe(F.col("to_account")))

    def daily(account: str, amount: str, total: str) -> DataFrame:
        return (moved.where(F.col(account).isNotNull() & is_finite(amount))
                .groupBy(F.col(account).alias("account"), "transaction_date")
                .agg(F.sum(amount).alias(total)))

    received = daily("to_account", "amount_received_usd", "received_usd").where(
        F.col("received_usd") > least_usd)
    sent = (daily("from_account", "amount_paid_usd", "_sent")
            .select("account", "_sent", F.explode(F.array(
                *[F.date_sub("transaction_date", d) for d in range(days)])).alias("transaction_date"))
            .groupBy("account", "transaction_date").agg(F.sum("_sent").alias("sent_usd")))
    return (received.join(sent, ["account", "transaction_date"])
            .where(F.col("sent_usd").between(F.col("received_usd") * low, F.col("received_usd") * high))
            .select("account", "transaction_date", "received_usd", "sent_usd",
                    (F.col("sent_usd") / F.col("received_usd")).alias("pass_ratio")))
