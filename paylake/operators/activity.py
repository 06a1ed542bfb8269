"""Who is active when: spells of account activity, payments made twice, banks
whose volume moved to a new level, and distinct parties over any period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions import columns as C
from paylake.functions.schemas import FACT_COLUMNS
from paylake.sources.tables import materialize

QUIET_HOURS = 24


def account_activity_sessions(fact: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Spells of activity per account, parted by more than ``quiet_hours`` without payments.

    Rows equal in every column count once.  They are told by two digests, so only
    those are moved and sorted, not the whole rows.  Payments are first added up
    per account and time, so a busy account has one row a moment.
    """
    sides = F.array(F.struct(F.col("from_account").alias("account"), F.lit(True).alias("sends")),
                    F.struct(F.col("to_account").alias("account"), F.lit(False).alias("sends")))
    entries = (fact.select("transaction_ts", C.row_digest(FACT_COLUMNS).alias("digest"),
                           C.row_digest(FACT_COLUMNS, salt=1).alias("digest2"), F.inline(sides))
               .where("account is not null").repartition("account", "transaction_ts"))
    moment = Window.partitionBy("account", "transaction_ts").orderBy("sends", "digest", "digest2")
    same = F.struct("sends", "digest", "digest2")
    first = entries.withColumn("first", ~same.eqNullSafe(F.lag(same).over(moment))).where("first")
    moments = first.groupBy("account", "transaction_ts").agg(
        F.count_if("sends").alias("sent"), F.count_if(~F.col("sends")).alias("received"))
    times = Window.partitionBy("account").orderBy("transaction_ts")
    earlier = F.lag("transaction_ts").over(times)
    begins = earlier.isNull() | (F.col("transaction_ts") > earlier + F.expr(f"INTERVAL {quiet_hours} HOURS"))
    placed = (moments.withColumn("begins", begins.cast("int"))
              .withColumn("spell", F.sum("begins").over(times)))
    spells = placed.groupBy("account", "spell").agg(
        F.min("transaction_ts").alias("session_start"), F.max("transaction_ts").alias("session_end"),
        F.sum("sent").alias("sent_count"), F.sum("received").alias("received_count"))
    quiet = (F.unix_micros("session_start")
             - F.unix_micros(F.lag("session_end").over(Window.partitionBy("account").orderBy("spell"))))
    return spells.select("account", "session_start", "session_end", "sent_count", "received_count",
                         F.floor(quiet / 1_000_000).alias("quiet_seconds"))


# --- payments made twice --------------------------------------------------------------------

REPEAT_MINUTES = 30
# Amounts within 1% of each other lie in the same or in adjacent steps of this width.
LOG_STEP = 0.0102


def with_near_neighbours(payments: DataFrame, accounts: list[str]) -> DataFrame:
    """Payments with another of the same ``accounts`` at most 30 minutes away.

    Neighbours are looked up within a day.  Payments so near to its start or end
    that one may lie in the next day all stay.
    """
    seconds, near, day = F.unix_seconds("transaction_ts"), 60 * REPEAT_MINUTES, 24 * 60 * 60
    times = Window.partitionBy(*accounts, "day").orderBy("transaction_ts")
    gap = lambda one, other: F.coalesce(F.unix_seconds(other) - F.unix_seconds(one) <= near, F.lit(False))
    into_day = F.pmod(seconds, F.lit(day))
    return (payments.withColumn("day", F.floor(seconds / day))
            .withColumns({"before": F.lag("transaction_ts").over(times), "after": F.lead("transaction_ts").over(times)})
            .where(gap("before", "transaction_ts") | gap("transaction_ts", "after")
                   | (into_day <= near) | (into_day >= day - near))
            .drop("day", "before", "after"))


def near_repeat_payments(fact: DataFrame) -> DataFrame:
    """Payments that repeat an earlier one: same accounts and currency, at most 30
    minutes later, and amounts within 1% of the larger.

    Rows with the same key and currency are one payment.  Most payments have no
    other near them in time, and are left out before any are compared.  The rest
    meet only others of the same half hour and amount step, or of adjacent ones,
    so a busy pair of accounts is spread over many groups.
    """
    accounts = ["from_account", "to_account", "payment_currency"]
    amount = F.col("amount_paid")
    valid = fact.where(F.col("from_account").isNotNull() & F.col("to_account").isNotNull()
                       & F.col("payment_currency").isNotNull() & (amount > 0) & (amount < float("inf")))
    payments = (materialize(with_near_neighbours(
                    valid.select("transaction_id", "transaction_ts", *accounts, "amount_paid"), accounts))
                .groupBy("transaction_id", "transaction_ts", *accounts)
                .agg(F.min("amount_paid").alias("amount_paid"))
                .withColumn("exact", F.expr("try_cast(amount_paid as decimal(38,6))"))
                .withColumn("slot", F.floor(F.unix_seconds("transaction_ts") / (60 * REPEAT_MINUTES)))
                .withColumn("step", F.floor(F.log(F.greatest(amount, F.lit(1e-6))) / LOG_STEP)))
    earlier = payments.select(
        *accounts, F.col("transaction_id").alias("earlier_id"), F.col("transaction_ts").alias("earlier_ts"),
        F.col("amount_paid").alias("earlier_amount"), F.col("exact").alias("earlier_exact"),
        F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"), "step")
    earlier = earlier.withColumn("step", F.explode(F.array(F.col("step") - 1, F.col("step"), F.col("step") + 1)))
    alike = lambda one, other: F.abs(one - other) * 100 <= F.greatest(one, other)
    before = (F.col("earlier_ts") < F.col("transaction_ts")) | (
        (F.col("earlier_ts") == F.col("transaction_ts")) & (F.col("earlier_amount") < amount))
    near = (F.col("transaction_ts") <= F.col("earlier_ts") + F.expr(f"INTERVAL {REPEAT_MINUTES} MINUTES")) & F.coalesce(
        alike(F.col("exact"), F.col("earlier_exact")), alike(amount, F.col("earlier_amount")))
    return (payments.join(earlier, [*accounts, "slot", "step"])
            .where(before & near & (F.col("earlier_id") != F.col("transaction_id")))
            .groupBy("transaction_id", "payment_currency", "transaction_ts", "from_account", "to_account", "amount_paid")
            .agg(F.count("*").alias("earlier_count"),
                 F.max_by("earlier_id", F.struct("earlier_ts", "earlier_amount")).alias("repeats_id")))


# --- banks at a new level --------------------------------------------------------------------

SHIFT_SCORE = 1.95


def bank_volume_shifts(fact: DataFrame) -> DataFrame:
    """Per sending bank, the date from which its share of all payments changed most.

    A date's gap is the bank's payments minus its overall share of that date's
    payments, so weekends and growth of the whole network cancel out.  The sum
    of the gaps strays far from zero only when the share moved and stayed.
    Gaps are added exactly, in whole numbers (multiplied by all payments).
    """
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    daily = fact.groupBy("transaction_date", "from_bank").agg(F.count("*").alias("sent"))
    order = Window.orderBy("transaction_date")  # one row a date
    dates = (daily.groupBy("transaction_date").agg(F.sum("sent").alias("day"))
             .select("transaction_date", "day", F.lead("transaction_date").over(order).alias("next_date"),
                     F.sum("day").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("all_before")))
    calendar = dates.agg(F.sum("day").alias("all"), F.collect_list(F.struct("*")).alias("dates"))
    banks = (daily.where("from_bank is not null").groupBy(F.col("from_bank").alias("bank_code"))
             .agg(F.sum("sent").alias("total"), F.map_from_entries(F.collect_list(
                 F.struct("transaction_date", "sent"))).alias("sent")))
    every = (banks.crossJoin(F.broadcast(calendar)).select("bank_code", "total", "all", "sent", F.inline("dates"))
             .withColumn("sent", F.coalesce(F.try_element_at("sent", F.col("transaction_date")), F.lit(0)))
             .withColumn("gap", (exact("sent") * F.col("all") - exact("total") * F.col("day")).cast("decimal(38,0)")))
    so_far = Window.partitionBy("bank_code").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    summed = every.select("*", F.abs(F.sum("gap").over(so_far)).alias("strayed"),
                          F.sum("sent").over(so_far).alias("before"))
    found = summed.groupBy("bank_code", "total", "all").agg(
        F.max(F.struct("strayed", (-F.unix_date("transaction_date")).alias("first"), "next_date", "before",
                       "all_before")).alias("top"),
        F.sqrt(F.sum(F.pow(F.col("gap").cast("double"), F.lit(2)))).alias("spread"))
    moved = F.col("spread") > 0
    score = F.when(moved, F.col("top.strayed").cast("double") / F.col("spread")).otherwise(0.0)
    share = lambda part, whole: F.when(moved, 100 * part / whole)
    return found.select(
        "bank_code", F.when(moved, F.col("top.next_date")).alias("shift_date"), score.alias("shift_score"),
        share(F.col("top.before"), F.col("top.all_before")).alias("share_before_pct"),
        share(F.col("total") - F.col("top.before"), F.col("all") - F.col("top.all_before")).alias("share_after_pct"),
        (score > SHIFT_SCORE).alias("shifted"))


# --- distinct parties over any period -----------------------------------------------------------

# Size of a sketch as a power of two: a standard error below 1%, 16 KB each.
SKETCH_SIZE = 14
PERIOD_DAYS = (7, 30, 90)


def party_summaries(fact: DataFrame) -> DataFrame:
    """One row a date with its payments and mergeable sketches of its banks and accounts."""
    sketch = lambda name: F.hll_sketch_agg(name, F.lit(SKETCH_SIZE))
    return (fact.groupBy("transaction_date")
            .agg(F.count("*").alias("record_count"), sketch("from_bank").alias("source_banks"),
                 sketch("to_bank").alias("dest_banks"), sketch("from_account").alias("senders"),
                 sketch("to_account").alias("receivers"))
            .withColumn("accounts", F.hll_union("senders", "receivers")).drop("senders", "receivers"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    distinct = lambda name: F.hll_sketch_estimate(F.hll_union_agg(name))
    return summaries.groupBy(*keys).agg(
        F.sum("record_count").alias("record_count"), distinct("source_banks").alias("approx_source_banks"),
        distinct("dest_banks").alias("approx_dest_banks"), distinct("accounts").alias("approx_accounts"))


def parties_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row for the dates from ``first`` to ``last``, read from the summaries alone."""
    return _merged(summaries.where(F.col("transaction_date").between(first, last)))


def period_active_parties(summaries: DataFrame, periods: tuple[int, ...] = PERIOD_DAYS) -> DataFrame:
    """For each date with payments, the parties active in the periods that end with it."""
    dates = summaries.select("transaction_date")
    days = F.explode(F.array(*[F.lit(p).cast("bigint") for p in periods])).alias("period_days")
    covering = (summaries.select("*", days)
                .withColumn("transaction_date", F.explode(F.expr(
                    "sequence(transaction_date, date_add(transaction_date, cast(period_days as int) - 1))"))))
    return _merged(covering.join(dates, "transaction_date", "left_semi"), "transaction_date", "period_days")
