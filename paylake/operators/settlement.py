"""Netting payments between banks into the few transfers that settle them.

Each bank's position on a date and currency is what it gets minus what it
gives.  The debts of all payers are laid end to end, and the claims of all
receivers beside them.  Where a debt and a claim overlap, that much is
transferred.  The overlaps are read off the sorted starts of all stretches, so
debtors and creditors are never joined with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.schemas import FACT_COLUMNS

LARGEST_AMOUNT = 1e20


def obstacle() -> Column:
    """Why a payment cannot be netted, or NULL."""
    amount = F.col("amount_paid")
    return (F.when(F.col("from_bank").isNull() | F.col("to_bank").isNull(), "missing bank")
            .when(F.col("payment_currency").isNull(), "missing currency")
            .when(amount.isNull() | F.isnan(amount) | (F.abs(amount) >= LARGEST_AMOUNT), "unusable amount"))


def unnetted_payments(fact: DataFrame) -> DataFrame:
    """``reason, payment_count`` of fact rows left out of the netting."""
    return (fact.select(obstacle().alias("reason")).where("reason is not null")
            .groupBy("reason").agg(F.count("*").alias("payment_count")))


def settlement_netting(fact: DataFrame) -> DataFrame:
    """Transfers that bring every bank's position to zero, per date and currency.

    Rows equal in every column count once.  Payers and receivers are taken in
    byte order of their codes.
    """
    moved = F.col("amount_paid").cast("decimal(38,6)")
    sides = F.array(F.struct(F.col("to_bank").alias("bank"), moved.alias("amount")),
                    F.struct(F.col("from_bank").alias("bank"), (-moved).alias("amount")))
    day = ["transaction_date", "currency_code"]
    positions = (fact.where(obstacle().isNull()).select(*FACT_COLUMNS).distinct()
                 .select("transaction_date", F.col("payment_currency").alias("currency_code"), F.inline(sides))
                 .groupBy(*day, "bank").agg(F.sum("amount").cast("decimal(38,6)").alias("position"))
                 .where("position != 0"))
    payer, size = F.col("position") < 0, F.abs("position")
    side = Window.partitionBy(*day, payer).orderBy("bank").rowsBetween(Window.unboundedPreceding, 0)
    stretches = positions.select(
        *day, F.when(payer, F.col("bank")).alias("from_bank"), F.when(~payer, F.col("bank")).alias("to_bank"),
        (F.sum(size).over(side) - size).cast("decimal(38,6)").alias("start"),
        F.sum(size).over(side).cast("decimal(38,6)").alias("end"))
    cuts = stretches.groupBy(*day, "start").agg(F.max("from_bank").alias("from_bank"),
                                                F.max("to_bank").alias("to_bank"), F.max("end").alias("end"))
    along = Window.partitionBy(*day).orderBy("start")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*day)
    until = F.coalesce(F.lead("start").over(along), F.max("end").over(whole))
    return cuts.select(*day, F.last("from_bank", ignorenulls=True).over(so_far).alias("from_bank"),
                       F.last("to_bank", ignorenulls=True).over(so_far).alias("to_bank"),
                       (until - F.col("start")).cast("decimal(38,6)").alias("transfer_amount"))
