"""Queries behind the executive, operations and risk dashboards.

Means and rates are recomputed from sums and counts, never averaged from a
stored mean or rate.  Sums here skip NaN as well as NULL, so one corrupt
amount does not blank a headline figure.  Top-k queries use ``orderBy``
followed by ``limit``, which Spark runs as a per-partition top-k and a
single small merge rather than a global sort.  Pivots always list their
values, so Spark needs no extra job to discover them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import columns as C

# Receiving currency codes shown as columns of the currency flow grid.
STANDARD_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "CNY", "INR", "CHF", "CAD",
                       "AUD", "MXN", "BRL", "SAR", "ILS", "RUB", "XBT"]

# Standard payment formats (after staging's trim and upper-case), with the
# output column each one is counted in.
STANDARD_FORMATS = [("ACH", "ach"), ("CHEQUE", "cheque"), ("CREDIT CARD", "credit_card"),
                    ("WIRE", "wire"), ("CASH", "cash"), ("REINVESTMENT", "reinvestment"),
                    ("BITCOIN", "bitcoin")]

def _count() -> F.Column:
    return F.count(F.lit(1))


def _flagged() -> F.Column:
    return F.count_if(F.col("is_laundering") == 1)


def executive_kpis(fact: DataFrame) -> DataFrame:
    """Total payments, amount paid, mean payment size and active senders."""
    return (fact.agg(
                _count().alias("total_transactions"),
                C.sum_skip_nan("amount_paid").alias("total_amount"),
                F.count_if(C.is_number("amount_paid")).alias("_n"),
                F.count_distinct("from_bank").alias("active_banks"))
            .select("total_transactions", "total_amount",
                    F.when(F.col("_n") > 0, F.col("total_amount") / F.col("_n"))
                    .alias("avg_transaction_amount"),
                    "active_banks"))


def daily_trend(fact: DataFrame) -> DataFrame:
    """Count and amount paid per date, in date order."""
    return (fact.groupBy("transaction_date")
            .agg(_count().alias("transaction_count"),
                 C.sum_skip_nan("amount_paid").alias("total_amount"))
            .orderBy("transaction_date"))


def top_banks(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k sending banks with the largest amount paid, ranked."""
    per_bank = (fact.where(F.col("from_bank").isNotNull())
                .groupBy(F.col("from_bank").alias("bank_code"))
                .agg(C.sum_skip_nan("amount_paid").alias("total_amount"),
                     _count().alias("transaction_count")))
    top = per_bank.orderBy(F.desc("total_amount"), F.asc("bank_code")).limit(k)
    w = Window.orderBy(F.desc("total_amount"), F.asc("bank_code"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"),
                      "bank_code", "total_amount", "transaction_count")


def currency_share(fact: DataFrame) -> DataFrame:
    """Per payment currency: count, amount and share of all payments."""
    per_ccy = (fact.groupBy(F.col("payment_currency").alias("currency_code"))
               .agg(_count().alias("transaction_count"),
                    C.sum_skip_nan("amount_paid").alias("total_amount")))
    # The grand total is taken over the small per-currency result, not the fact.
    total = per_ccy.agg(F.sum("transaction_count").alias("_all"))
    return (per_ccy.crossJoin(F.broadcast(total))
            .select("currency_code", "transaction_count", "total_amount",
                    C.pct_half_up("transaction_count", "_all").alias("count_share_pct")))


def currency_flow_heatmap(fact: DataFrame, targets: list[str] | None = None) -> DataFrame:
    """Payment currency by standard receiving currency grid of counts."""
    targets = targets or STANDARD_CURRENCIES
    cells = [F.count_if(F.col("receiving_currency") == t).alias(t) for t in targets]
    grid = (fact.groupBy(F.col("payment_currency").alias("source_currency")).agg(*cells))
    return grid.select("source_currency",
                       *[F.when(F.col(t) > 0, F.col(t)).alias(t) for t in targets])


def operational_kpis(fact: DataFrame, health: DataFrame) -> DataFrame:
    """Last report time and rows processed from the health report; distinct
    senders and receivers over the whole fact (daily counts cannot be added)."""
    h = health.agg(F.max("report_generated_at").alias("last_refresh"),
                   F.sum("record_count").cast("long").alias("records_processed"))
    f = fact.agg(F.count_distinct("from_bank").alias("source_banks"),
                 F.count_distinct("to_bank").alias("dest_banks"))
    return h.crossJoin(f).select("last_refresh", "records_processed", "source_banks", "dest_banks")


def hourly_heatmap(fact: DataFrame) -> DataFrame:
    """Weekday by hour-of-day grid of payment counts over all dates."""
    cells = [F.count_if(F.col("transaction_hour") == h).alias(f"h{h:02d}") for h in range(24)]
    grid = fact.groupBy("day_of_week").agg(*cells)
    return grid.select("day_of_week", *[F.when(F.col(f"h{h:02d}") > 0, F.col(f"h{h:02d}"))
                                        .alias(f"h{h:02d}") for h in range(24)])


def daily_record_count(health: DataFrame) -> DataFrame:
    """Records per date from the health report, in date order."""
    return health.select("transaction_date", "record_count").orderBy("transaction_date")


def hourly_distribution(fact: DataFrame) -> DataFrame:
    """Count and amount paid per hour of day over all dates."""
    return (fact.groupBy("transaction_hour")
            .agg(_count().alias("transaction_count"),
                 C.sum_skip_nan("amount_paid").alias("total_amount")))


def weekly_health(health: DataFrame) -> DataFrame:
    """Per Monday-based week: days with data, rows, first and last hour."""
    return (health.groupBy(C.week_start("transaction_date").alias("week_start"))
            .agg(F.count_distinct("transaction_date").alias("days_with_data"),
                 F.sum("record_count").cast("long").alias("record_count"),
                 F.min("earliest_hour").alias("earliest_hour"),
                 F.max("latest_hour").alias("latest_hour")))


def risk_kpis(fact: DataFrame) -> DataFrame:
    """Flagged count, overall flag rate and amount paid by flagged payments."""
    flag = F.col("is_laundering") == 1
    return (fact.agg(_count().alias("total_transactions"),
                     _flagged().alias("flagged_count"),
                     C.sum_skip_nan(F.when(flag, F.col("amount_paid"))).alias("amount_at_risk"))
            .select("total_transactions", "flagged_count",
                    C.pct_half_up("flagged_count", "total_transactions").alias("flag_rate_pct"),
                    "amount_at_risk"))


def _flag_rate_by(fact: DataFrame, key: str) -> DataFrame:
    return (fact.groupBy(key)
            .agg(_count().alias("transaction_count"), _flagged().alias("flagged_count"))
            .withColumn("flag_rate_pct", C.pct_half_up("flagged_count", "transaction_count")))


def flag_rate_by_format(fact: DataFrame) -> DataFrame:
    """Flagged share per normalized payment format."""
    return _flag_rate_by(fact, "payment_format")


def flag_rate_by_tier(fact: DataFrame) -> DataFrame:
    """Flagged share per value tier."""
    return _flag_rate_by(fact, "value_tier")


def busiest_senders(fact: DataFrame, k: int) -> DataFrame:
    """The k non-NULL sending banks with the most rows, ties by code."""
    return (fact.where(F.col("from_bank").isNotNull())
            .groupBy("from_bank").agg(_count().alias("_n"))
            .orderBy(F.desc("_n"), F.asc("from_bank")).limit(k)
            .select(F.col("from_bank").alias("bank_code")))


def bank_flow_heatmap(fact: DataFrame, k: int = 10) -> DataFrame:
    """Sender by receiver grid among the k busiest senders, every cell present.

    The bank list is at most k rows, so broadcasting it is safe whatever the
    data size; the fact is filtered by a broadcast semi join and aggregated
    before the k x k grid is completed.
    """
    banks = busiest_senders(fact, k)
    b = F.broadcast(banks)
    cells = (fact.join(b.withColumnRenamed("bank_code", "from_bank"), "from_bank", "left_semi")
             .join(b.withColumnRenamed("bank_code", "to_bank"), "to_bank", "left_semi")
             .groupBy("from_bank", "to_bank")
             .agg(_count().alias("transaction_count"),
                  C.sum_skip_nan("amount_paid").alias("total_amount")))
    grid = (b.withColumnRenamed("bank_code", "from_bank")
            .crossJoin(b.withColumnRenamed("bank_code", "to_bank")))
    return (grid.join(cells, ["from_bank", "to_bank"], "left")
            .select("from_bank", "to_bank",
                    F.coalesce("transaction_count", F.lit(0)).cast("long").alias("transaction_count"),
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount")))


def top_suspicious_pairs(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k bank pairs with the most flagged payments, ranked."""
    flag = F.col("is_laundering") == 1
    pairs = (fact.where(F.col("from_bank").isNotNull() & F.col("to_bank").isNotNull())
             .groupBy("from_bank", "to_bank")
             .agg(_flagged().alias("flagged_count"),
                  C.sum_skip_nan(F.when(flag, F.col("amount_paid"))).alias("flagged_amount"),
                  _count().alias("transaction_count"))
             .where(F.col("flagged_count") > 0))
    order = [F.desc("flagged_count"), F.desc("flagged_amount"), F.asc("from_bank"), F.asc("to_bank")]
    top = pairs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "from_bank", "to_bank", "flagged_count", "flagged_amount", "transaction_count")


def monthly_volume(fact: DataFrame) -> DataFrame:
    """Count and amount paid per calendar month, ascending."""
    return (fact.groupBy(F.trunc("transaction_date", "month").alias("month_start"))
            .agg(_count().alias("transaction_count"),
                 C.sum_skip_nan("amount_paid").alias("total_amount"))
            .orderBy("month_start"))


def settlement_breakdown(fact: DataFrame) -> DataFrame:
    """Count and amount paid by sending bank, payment currency and format."""
    return (fact.groupBy("from_bank", "payment_currency", "payment_format")
            .agg(_count().alias("transaction_count"),
                 C.sum_skip_nan("amount_paid").alias("total_amount")))


def table_preview(daily: DataFrame, n: int = 10) -> DataFrame:
    """First n rows of the daily fact in grain order, with their position."""
    order = [F.asc_nulls_first("transaction_date"), F.asc_nulls_first("bank_code"),
             F.asc_nulls_first("currency_code")]
    top = daily.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      *daily.columns)


def format_mix_by_bank(fact: DataFrame) -> DataFrame:
    """Per sending bank, payments in each standard format, other and missing."""
    fmt = F.col("payment_format")
    known = [code for code, _ in STANDARD_FORMATS]
    cells = [F.count_if(fmt == code).alias(name) for code, name in STANDARD_FORMATS]
    cells += [F.count_if(fmt.isNotNull() & ~fmt.isin(known)).alias("other_format"),
              F.count_if(fmt.isNull()).alias("null_format")]
    return (fact.where(F.col("from_bank").isNotNull())
            .groupBy(F.col("from_bank").alias("bank_code")).agg(*cells))
