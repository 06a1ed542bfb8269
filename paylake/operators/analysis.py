"""Analyses of payments and landings for settlement, data health and review.

All are aggregations, windows over already-aggregated (small) groups, or
joins of aggregates.  Where a group can be very large (one busy account or
bank may carry a large share of all payments), the work is arranged so that
partial aggregation shrinks it before any shuffle and no task ever has to
hold a whole group's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import columns as C
from paylake.functions.schemas import FACT_COLUMNS, RAW_COLUMNS
from paylake.operators.skew import attach_per_key, join_per_key
from paylake.sources.tables import materialize


def _count() -> Column:
    return F.count(F.lit(1))


# --- landings and loads -----------------------------------------------------------

def duplicate_landing_audit(raw: DataFrame) -> DataFrame:
    """Raw payments loaded more than once, with copies and landing dates.

    Rows are grouped on all eleven payment columns; grouping treats NULL as
    equal to NULL and NaN as equal to NaN.
    """
    return (raw.groupBy(*RAW_COLUMNS)
            .agg(_count().alias("copies"),
                 F.count_distinct("ingestion_date").alias("landings"),
                 F.min("ingestion_date").alias("first_ingestion_date"),
                 F.max("ingestion_date").alias("last_ingestion_date"))
            .where(F.col("copies") > 1))


def landing_lag_profile(raw: DataFrame) -> DataFrame:
    """Rows per landing date and days between event and landing."""
    lag = F.datediff("ingestion_date", F.to_date("timestamp")).cast("long")
    return (raw.groupBy("ingestion_date", lag.alias("lag_days"))
            .agg(_count().alias("row_count")))


def high_water_mark_drops(raw: DataFrame, landed: DataFrame, kept: DataFrame) -> DataFrame:
    """Per kept landing: good records admitted, dropped as late or tied, and
    without a timestamp, against the raw table's latest event.  A landing
    without good records has zeros."""
    mark = F.broadcast(raw.agg(F.max("timestamp").alias("_m")))
    ts = F.col("timestamp")
    counts = (landed.crossJoin(mark)
            .groupBy("delivery_id", "ingestion_date")
            .agg(_count().alias("good_records"),
                 F.count_if(ts.isNull()).alias("null_ts"),
                 F.count_if(ts < F.col("_m")).alias("late"),
                 F.count_if(ts == F.col("_m")).alias("tied"),
                 F.count_if(ts.isNotNull() & (F.col("_m").isNull() | (ts > F.col("_m"))))
                 .alias("admitted")))
    return (kept.select("delivery_id", "ingestion_date")
            .join(counts, ["delivery_id", "ingestion_date"], "left").na.fill(0))


def surrogate_key_collisions(fact: DataFrame) -> DataFrame:
    """Keys shared by rows that differ in some column.

    Nearly all keys have one row, or equal ones.  Two digests of each row tell
    which keys do not, and only their rows are compared in full.  Per key and column,
    the least and greatest value are compared (plain partial aggregates);
    distinct rows are counted as the set of row fingerprints (MD5 of the
    row as JSON, NULL fields left out, NaN kept, times to the microsecond),
    a set no larger than the number of distinct versions of the key.
    """
    others = [c for c in FACT_COLUMNS if c != "transaction_id"]
    fingerprint = F.md5(F.to_json(F.struct(*others),
                                  {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}))
    per_key = _rows_in_conflict(fact, others).groupBy("transaction_id").agg(
        _count().alias("row_count"),
        *[(~F.min(F.struct(c)).eqNullSafe(F.max(F.struct(c)))).alias(f"_d_{c}") for c in others],
        F.collect_set(fingerprint).alias("_versions"))
    differing = F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in sorted(others)]),
                         lambda x: x.isNotNull())
    return (per_key.where(F.col("row_count") > 1)
            .withColumn("differing_columns", differing)
            .where(F.size("differing_columns") > 0)
            .select("transaction_id", "row_count",
                    F.size("_versions").cast("long").alias("distinct_rows"),
                    "differing_columns"))


def _rows_in_conflict(fact: DataFrame, columns: list[str]) -> DataFrame:
    """All rows of keys whose rows differ in ``columns``.

    Keys are compared by their hashes, so a few other rows may be among them.
    """
    hashed = F.xxhash64("transaction_id").alias("_key")
    digests = fact.select(hashed, *[C.row_digest(columns, salt).alias(f"_d{salt}") for salt in (0, 1)])
    differ = (digests.groupBy("_key")
              .agg(_count().alias("_rows"), (F.min("_d0") != F.max("_d0")).alias("_differ0"),
                   (F.min("_d1") != F.max("_d1")).alias("_differ1"))
              .where("_differ0 OR _differ1").select("_key", "_rows"))
    return attach_per_key(fact.select("*", hashed), differ, ["_key"], "_rows").where(F.col("_rows").isNotNull())


# --- settlement and accounts ---------------------------------------------------------

def settlement_reconciliation(raw: DataFrame) -> DataFrame:
    """Per date, sending bank and currency: records that arrived on time (at
    most a day after the payment), late ones, and repeats of the same record.

    Copies are combined first, so a record that landed many times is one row.
    """
    records = (raw.where(F.col("timestamp").isNotNull()).groupBy(*RAW_COLUMNS)
               .agg(_count().alias("_copies"), F.min("ingestion_date").alias("_first")))
    day = C.utc_date("timestamp")
    on_time = F.coalesce(F.col("_first") <= F.date_add(day, 1), F.lit(False))
    paid = C.finite_or_null("amount_paid")
    money = lambda amount: F.coalesce(F.sum(amount), F.lit(0.0))
    return (records.groupBy(day.alias("transaction_date"), F.col("from_bank").alias("bank_code"),
                            F.col("payment_currency").alias("currency_code"))
            .agg(F.count_if(on_time).alias("on_time_count"), F.count_if(~on_time).alias("late_count"),
                 F.sum(F.col("_copies") - 1).alias("repeated_count"),
                 money(F.when(on_time, paid)).alias("on_time_amount"),
                 money(F.when(~on_time, paid)).alias("late_amount"),
                 money((F.col("_copies") - 1) * paid).alias("repeated_amount")))


def bank_net_position(fact: DataFrame) -> DataFrame:
    """Per date, bank and currency: money sent, received and the net."""
    keys = ["transaction_date", "bank_code", "currency_code"]
    sent = (fact.where(F.col("from_bank").isNotNull() & F.col("payment_currency").isNotNull())
            .groupBy("transaction_date", F.col("from_bank").alias("bank_code"),
                     F.col("payment_currency").alias("currency_code"))
            .agg(_count().alias("sent_count"), C.sum_skip_nan("amount_paid").alias("sent_amount")))
    received = (fact.where(F.col("to_bank").isNotNull() & F.col("receiving_currency").isNotNull())
                .groupBy("transaction_date", F.col("to_bank").alias("bank_code"),
                         F.col("receiving_currency").alias("currency_code"))
                .agg(_count().alias("received_count"),
                     C.sum_skip_nan("amount_received").alias("received_amount")))
    both = sent.join(received, keys, "full_outer")
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    return both.select(
        *keys,
        F.coalesce("sent_count", zero_l).alias("sent_count"),
        F.coalesce("sent_amount", zero_d).alias("sent_amount"),
        F.coalesce("received_count", zero_l).alias("received_count"),
        F.coalesce("received_amount", zero_d).alias("received_amount"),
        (F.coalesce("received_amount", zero_d) - F.coalesce("sent_amount", zero_d)).alias("net_amount"))


def account_activity_summary(fact: DataFrame) -> DataFrame:
    """Per account: payments sent and received, distinct counterparties, and
    first and last activity.  Each payment is seen once per role."""
    sent = fact.where(F.col("from_account").isNotNull()).select(
        F.col("from_account").alias("account"), F.lit(True).alias("_sent"),
        F.col("to_account").alias("_other"), "transaction_ts")
    received = fact.where(F.col("to_account").isNotNull()).select(
        F.col("to_account").alias("account"), F.lit(False).alias("_sent"),
        F.col("from_account").alias("_other"), "transaction_ts")
    roles = sent.unionByName(received)
    return (roles.groupBy("account")
            .agg(F.count_if(F.col("_sent")).alias("sent_count"),
                 F.count_if(~F.col("_sent")).alias("received_count"),
                 F.count_distinct(F.when(F.col("_sent"), F.col("_other"))).alias("payees"),
                 F.count_distinct(F.when(~F.col("_sent"), F.col("_other"))).alias("payers"),
                 F.min("transaction_ts").alias("first_seen"),
                 F.max("transaction_ts").alias("last_seen")))


def fan_out_accounts(fact: DataFrame, min_payees: int = 10) -> DataFrame:
    """Sending accounts paying at least ``min_payees`` distinct receivers in a day."""
    return (fact.where(F.col("from_account").isNotNull())
            .groupBy("from_account", "transaction_date")
            .agg(F.count_distinct("to_account").alias("payee_count"),
                 _count().alias("payment_count"),
                 C.sum_skip_nan("amount_paid").alias("total_paid"),
                 F.count_if(F.col("is_laundering") == 1).alias("flagged_count"))
            .where(F.col("payee_count") >= min_payees))


def kth_smallest(values: DataFrame, key: str, value: str, q: float, rank: Column,
                 accuracy: int = 10000) -> DataFrame:
    """Exact k-th smallest ``value`` per ``key``; returns ``key, n, kth``.

    ``rank`` is k as an expression over the group size ``n``, near ``q * n``.
    Approximate quantiles at q -/+ 3 / ``accuracy`` cut each key's values in
    three.  Counting the parts shows which one holds the k-th value, nearly
    always the narrow middle one, and only that part is ranked.  Equal values
    of a key are combined first, and busy keys are spread over tasks.
    """
    d = 3.0 / accuracy
    cuts = (values.groupBy(key)
            .agg(_count().alias("n"),
                 F.percentile_approx(value, [max(0.0, q - d), min(1.0, q + d)], accuracy).alias("_p"))
            .select(key, "n", F.col("_p")[0].alias("_lo"), F.col("_p")[1].alias("_hi")))
    combined = values.groupBy(key, value).agg(_count().alias("_c"))
    parted = join_per_key(combined, cuts, key, "n").select(
        key, "n", value, "_c",
        F.when(F.col(value) < F.col("_lo"), 0).when(F.col(value) <= F.col("_hi"), 1).otherwise(2)
        .alias("_part"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    wanted = (parted.groupBy(key, "n", "_part").agg(F.sum("_c").alias("_size"))
              .withColumn("_below", F.coalesce(F.sum("_size").over(before), F.lit(0)))
              .withColumn("_k", rank.cast("long"))
              .where((F.col("_below") < F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_size")))
              .select(key, "n", "_k", "_below", F.col("_part").alias("_wanted")))
    inside = join_per_key(parted.drop("n"), wanted, key, "n").where(F.col("_part") == F.col("_wanted"))
    upto = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (inside.withColumn("_upto", F.col("_below") + F.sum("_c").over(upto))
            .where(F.col("_upto") >= F.col("_k"))
            .groupBy(key, "n").agg(F.min(value).alias("kth")))


def payment_amount_outliers(fact: DataFrame, min_rows: int = 5, factor: float = 20.0) -> DataFrame:
    """Payments at least ``factor`` times their sending account's median
    amount, for accounts with at least ``min_rows`` payments."""
    rows = fact.where(F.col("from_account").isNotNull() & C.is_number("amount_paid"))
    med = materialize(kth_smallest(rows.select("from_account", "amount_paid"), "from_account",
                                   "amount_paid", 0.5, F.ceil(F.col("n") / 2)))
    med = med.where((F.col("n") >= min_rows) & (F.col("kth") > 0))
    return (join_per_key(rows, med, "from_account", "n")
            .where(F.col("amount_paid") >= F.col("kth") * factor)
            .select("transaction_id", "transaction_ts", "from_account", "amount_paid",
                    F.col("kth").alias("account_median"),
                    (F.col("amount_paid") / F.col("kth")).alias("ratio"),
                    F.col("n").alias("account_rows")))


# --- rankings and running totals ------------------------------------------------------

def top_banks_per_day(fact: DataFrame, k: int = 3) -> DataFrame:
    """Per date, the k sending banks with the most payments.

    The window runs over one aggregated row per (date, bank), never over
    payment rows.
    """
    per = (fact.where(F.col("from_bank").isNotNull())
           .groupBy("transaction_date", F.col("from_bank").alias("bank_code"))
           .agg(_count().alias("transaction_count"),
                C.sum_skip_nan("amount_paid").alias("total_amount")))
    w = Window.partitionBy("transaction_date").orderBy(F.desc("transaction_count"), F.asc("bank_code"))
    return (per.withColumn("rank", F.row_number().over(w).cast("long"))
            .where(F.col("rank") <= k)
            .select("transaction_date", "rank", "bank_code", "transaction_count", "total_amount"))


def cumulative_bank_volume(fact: DataFrame) -> DataFrame:
    """Per sending bank and date: that day's figures and running totals."""
    per = (fact.where(F.col("from_bank").isNotNull())
           .groupBy(F.col("from_bank").alias("bank_code"), "transaction_date")
           .agg(_count().alias("daily_count"), C.sum_skip_nan("amount_paid").alias("daily_amount")))
    w = (Window.partitionBy("bank_code").orderBy("transaction_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return (per.withColumn("cumulative_count", F.sum("daily_count").over(w).cast("long"))
            .withColumn("cumulative_amount", F.sum("daily_amount").over(w)))


def currency_week_over_week(fact: DataFrame) -> DataFrame:
    """Weekly payment counts per payment currency and the change from the
    week seven days earlier (0 when that week had none)."""
    weekly = (fact.where(F.col("payment_currency").isNotNull())
              .groupBy(F.col("payment_currency").alias("currency_code"),
                       C.week_start("transaction_date").alias("week_start"))
              .agg(_count().alias("transaction_count")))
    prev = weekly.select("currency_code",
                         F.date_add("week_start", 7).alias("week_start"),
                         F.col("transaction_count").alias("prev_week_count"))
    joined = weekly.join(prev, ["currency_code", "week_start"], "left")
    prev_n = F.coalesce("prev_week_count", F.lit(0)).cast("long")
    change = F.when(prev_n > 0, C.pct_half_up(F.col("transaction_count") - prev_n, prev_n))
    return joined.select("currency_code", "week_start", "transaction_count",
                         prev_n.alias("prev_week_count"), change.alias("change_pct"))



def bank_pair_velocity(fact: DataFrame, days: int = 28) -> DataFrame:
    """Per ordered bank pair, date and hour: payments in that hour against the
    pair's mean for the same hour over the ``days`` days before, to spot
    bursts between two institutions.

    Hours without payments count as zero in the mean.  In the first weeks of
    the data, the mean is over the days there are.  The window runs over
    one aggregated row per pair, hour and date, so its size is bounded by the
    number of days, never by the number of payments.
    """
    hourly = (fact.where(F.col("from_bank").isNotNull() & F.col("to_bank").isNotNull())
              .groupBy("from_bank", "to_bank", "transaction_date", "transaction_hour")
              .agg(_count().alias("transaction_count")))
    day_no = F.unix_date("transaction_date")
    w = (Window.partitionBy("from_bank", "to_bank", "transaction_hour").orderBy(day_no)
         .rangeBetween(-days, -1))
    first = F.broadcast(hourly.agg(F.min(day_no).alias("_first")))
    history = F.greatest(F.lit(1), F.least(F.lit(days), day_no - F.col("_first")))
    trailing = F.coalesce(F.sum("transaction_count").over(w), F.lit(0)) / history
    return (hourly.crossJoin(first).withColumn("trailing_mean", trailing).drop("_first")
            .withColumn("burst_ratio", F.when(F.col("trailing_mean") > 0,
                                              F.col("transaction_count") / F.col("trailing_mean"))))
