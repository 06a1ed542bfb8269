"""Approximate aggregates for cheap checks at scale.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-
Khanna summaries; both are mergeable partial aggregates, so a day or group
of any size is summarized on the map side in bounded memory and only the
sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions import columns as C

# Relative standard deviation of the distinct-count sketches.  At 1% the
# estimate stays well inside 5% of the exact count, and small counts are
# counted exactly by the sketch's sparse form.
DISTINCT_RSD = 0.01
# Quantile accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_daily_health(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per date: exact row count and estimated distinct senders, receivers
    and payment currencies."""
    return (fact.groupBy("transaction_date")
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.approx_count_distinct("from_bank", rsd).alias("approx_source_banks"),
                 F.approx_count_distinct("to_bank", rsd).alias("approx_dest_banks"),
                 F.approx_count_distinct("payment_currency", rsd).alias("approx_currencies")))


def approx_amount_percentiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per payment format: approximate median, 90th and 99th percentile of
    the amount paid (NULL and NaN amounts left out)."""
    amount = F.when(C.is_number("amount_paid"), F.col("amount_paid"))
    return (fact.groupBy("payment_format")
            .agg(F.count(amount).alias("n"),
                 F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy).alias("_p"))
            .select("payment_format", "n",
                    F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                    F.col("_p")[2].alias("p99")))


def heavy_senders(fact: DataFrame, share: float = 0.0005) -> DataFrame:
    """Sending accounts making at least ``share`` of all payments.

    Counting per account is a partial aggregate (each mapper sends one row
    per account it saw), so the counts are exact at the cost of an
    approximate sketch; the total is a one-row aggregate broadcast to the
    filter.
    """
    rows = fact.where(F.col("from_account").isNotNull())
    total = F.broadcast(rows.agg(F.count(F.lit(1)).alias("_n")))
    return (rows.groupBy("from_account").agg(F.count(F.lit(1)).alias("est_count"))
            .crossJoin(total)
            .where(F.col("est_count") >= F.col("_n") * share)
            .select("from_account", "est_count"))
