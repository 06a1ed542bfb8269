"""What was known when, and what each account was told: versions of payments and
account statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions import columns as C
from paylake.functions.schemas import FACT_COLUMNS
from paylake.operators.settlement import LARGEST_AMOUNT


def payment_version_history(loaded: DataFrame, landed: DataFrame) -> DataFrame:
    """Every version of each payment with the landing dates between which it held.

    Both inputs are fact rows with ``ingestion_date``; ``landed`` also has
    ``landed_at`` and ``line_no``.  One row counts per payment and date: the
    latest landed one, else the greatest loaded one.  A row equal to the one
    before it starts no version.
    """
    none = {"landed_at": F.lit(None).cast("timestamp"), "line_no": F.lit(None).cast("bigint")}
    rows = (loaded.withColumns(none).unionByName(landed.select(*loaded.columns, "landed_at", "line_no"))
            .repartition("transaction_id"))
    date, row = F.struct("ingestion_date"), F.struct(*FACT_COLUMNS)
    one = Window.partitionBy("transaction_id")
    order = one.orderBy("ingestion_date", "landed_at", "line_no", *FACT_COLUMNS[1:])
    daily = rows.withColumn("next", F.lead(date).over(order)).where(~date.eqNullSafe(F.col("next")))
    dates = one.orderBy("ingestion_date")
    starts = daily.withColumn("earlier", F.lag(row).over(dates)).where(~row.eqNullSafe(F.col("earlier")))
    return starts.select(*FACT_COLUMNS, F.col("ingestion_date").alias("valid_from"),
                         F.lead("ingestion_date").over(dates).alias("valid_to"))


def payments_known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The payments as they were known once all landings of ``day`` had come in."""
    return history.where((F.col("valid_from") <= F.lit(day)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))).select(*FACT_COLUMNS)


def _entries(fact: DataFrame) -> DataFrame:
    """A debit and a credit per payment, with a digest of the row they come from."""
    entry = lambda side, account, other, amount, currency: F.struct(
        F.col(account).alias("account"), F.col(currency).alias("currency_code"), F.lit(side).alias("side"),
        F.col(other).alias("counterparty"), F.col(amount).alias("amount"))
    return fact.select(
        "transaction_date", "transaction_ts", "transaction_id", C.row_digest(FACT_COLUMNS).alias("digest"),
        F.inline(F.array(entry("debit", "from_account", "to_account", "amount_paid", "payment_currency"),
                         entry("credit", "to_account", "from_account", "amount_received", "receiving_currency")))
    ).where("account is not null")


def _moved_once(entries: DataFrame, *keys: str) -> DataFrame:
    """``entries`` without repeats of the same row, and the amount that each moved.

    Repeats are found by sorting within ``keys``, by which the entries already lie together.
    """
    same = F.struct("transaction_id", "side", "digest")
    order = Window.partitionBy(*keys).orderBy("transaction_ts", "transaction_id", "side", "digest")
    counted = F.col("amount").isNotNull() & ~F.isnan("amount") & (F.abs("amount") < LARGEST_AMOUNT)
    signed = F.when(F.col("side") == "debit", -F.col("amount")).otherwise(F.col("amount"))
    return (entries.withColumn("first", ~same.eqNullSafe(F.lag(same).over(order))).where("first").drop("first", "digest")
            .withColumn("moved", F.when(counted, signed).otherwise(0.0).cast("decimal(38,6)")))


def account_statements(fact: DataFrame, share: int = 1000) -> DataFrame:
    """Every payment in and out of each account with the net amount to date per currency.

    Rows equal in every column count once.  Entries are dealt out once, by ranges
    of accounts, and added up where they lie.  Accounts with more than one
    ``share``-th of all payments are cut into days, so a busy account is no
    single task.  What such an account moved before each day is added from a
    table with one row a day.
    """
    entries = _entries(fact)
    busy = [r["account"] for r in entries.groupBy("account").count()
            .where(F.col("count") * share > fact.count()).select("account").collect()]  # at most 2 * share
    is_busy = F.col("account").isin(busy)
    ranges = ["account", "day"] if busy else ["account"]
    keys = [*ranges, "currency_code"]
    dealt = (entries.withColumn("day", F.when(is_busy, F.col("transaction_date"))).drop("transaction_date")
             .repartitionByRange(*ranges))
    until = Window.partitionBy(*keys).orderBy("transaction_ts").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = _moved_once(dealt, *keys).withColumn("net", F.sum("moved").over(until))
    if busy:
        days = Window.partitionBy("account", "currency_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        earlier = (_moved_once(entries.where(is_busy).withColumnRenamed("transaction_date", "day"), *keys)
                   .groupBy(*keys).agg(F.sum("moved").alias("moved"))
                   .select(F.struct(*keys).alias("key"), F.sum("moved").over(days).alias("before")))
        summed = summed.join(F.broadcast(earlier), F.struct(*keys).eqNullSafe(F.col("key")), "left")
    else:
        summed = summed.withColumn("before", F.lit(None).cast("decimal(38,6)"))
    return summed.select("account", "currency_code", "transaction_ts", "transaction_id", "side", "counterparty", "amount",
                         (F.coalesce("before", F.lit(0)) + F.col("net")).cast("decimal(38,6)").alias("net_to_date"))


def by_account(statements: DataFrame) -> DataFrame:
    """Statements in order within the ranges of accounts they lie in, so that files and
    row groups of other accounts are skipped when one is read."""
    return statements.sortWithinPartitions("account", "transaction_ts")


def statement_of(spark: SparkSession, path: str, account: str) -> DataFrame:
    """One account's stored statement in order of time."""
    return spark.read.parquet(path).where(F.col("account") == account).orderBy("transaction_ts", "transaction_id")
