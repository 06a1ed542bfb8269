"""Landings whose amounts don't look like those loaded so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A difference has to be large enough to matter, and hardly be chance.
LEAST_DISTANCE = 0.25
LEAST_SCORE = 1.95
# Ranges of amounts, each 2% wide, within which amounts are ranked.
RANGES_PER_LOG = 50


def _amounts(rows: DataFrame, *keys: str) -> DataFrame:
    """How often each usable amount occurs, per currency and ``keys``."""
    amount = F.col("amount_paid")
    usable = F.col("payment_currency").isNotNull() & amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) < float("inf"))
    return (rows.where(usable).groupBy(*keys, F.col("payment_currency").alias("currency_code"), amount.alias("amount"))
            .agg(F.count("*").alias("count")))


def _ranked(amounts: DataFrame) -> DataFrame:
    """``amounts`` with ``upto``, the loaded payments of the currency up to each amount.

    Ranked within narrow ranges of amounts first and then over the ranges, so
    that a currency with most of the payments is no single task.
    """
    spread = F.floor(F.signum("amount") * F.log1p(F.abs("amount")) * RANGES_PER_LOG)
    placed = amounts.withColumn("range", spread)
    ranges = Window.partitionBy("currency_code").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("currency_code", "range").agg(F.sum("count").alias("held"))
              .select("currency_code", "range", F.coalesce(F.sum("held").over(ranges), F.lit(0)).alias("before")))
    within = Window.partitionBy("currency_code", "range").orderBy("amount")
    return (placed.withColumn("here", F.sum("count").over(within)).join(before, ["currency_code", "range"])
            .select("currency_code", "amount", "count", (F.col("before") + F.col("here")).alias("upto")))


def landing_amount_drift(loaded: DataFrame, landed: DataFrame) -> DataFrame:
    """Per landing and currency, how far its amounts lie from those loaded before.

    ``distance`` is the largest gap between the shares of amounts up to any
    value, which is reached at or just below an amount of the landing.
    ``landed`` has ``delivery_id``.
    """
    new = _amounts(landed, "delivery_id")
    points = new.select("currency_code", "amount", F.lit(0).cast("bigint").alias("count")).distinct()
    ranked = _ranked(_amounts(loaded).unionByName(points).groupBy("currency_code", "amount").agg(F.sum("count").alias("count")))
    sizes = ranked.groupBy("currency_code").agg(F.sum("count").alias("history_count"))
    middle = (ranked.join(sizes, "currency_code").where("upto * 2 >= history_count and history_count > 0")
              .groupBy("currency_code").agg(F.min("amount").alias("history_median")))
    one = ["delivery_id", "currency_code"]
    order, whole = Window.partitionBy(*one).orderBy("amount"), Window.partitionBy(*one)
    own = new.select(*one, "amount", "count", F.sum("count").over(order).alias("own_upto"),
                     F.sum("count").over(whole).alias("landing_count"))
    both = (own.join(ranked.select("currency_code", "amount", F.col("count").alias("equal"), "upto"), ["currency_code", "amount"])
            .join(sizes, "currency_code"))
    gap = lambda mine, theirs: F.abs(F.try_divide(mine, F.col("landing_count")) - F.try_divide(theirs, F.col("history_count")))
    found = both.groupBy(*one, "landing_count", "history_count").agg(
        F.max(F.greatest(gap(F.col("own_upto"), F.col("upto")),
                         gap(F.col("own_upto") - F.col("count"), F.col("upto") - F.col("equal")))).alias("distance"),
        F.min(F.when(F.col("own_upto") * 2 >= F.col("landing_count"), F.col("amount"))).alias("median"))
    n, m = F.col("landing_count"), F.col("history_count")
    return (found.join(middle, "currency_code", "left")
            .select(*one, "landing_count", "history_count",
                    F.try_divide("median", "history_median").alias("median_ratio"), "distance",
                    ((F.col("distance") > LEAST_DISTANCE)
                     & (F.col("distance") * F.sqrt(n * m / (n + m)) > LEAST_SCORE)).alias("drifted")))
