"""Money that returns to its sender within a few payments and days.

A cycle is a chain of payments, each sent later than the one before and by the
account that one paid, whose last payment reaches the first sender.  Few
payments start one.  These are found first: a cycle is two chains of half its
length that meet, and of all half chains from one payment to one account only
the earliest to arrive matters.  Full chains are then followed from the starts
alone, through the payments near them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.operators.skew import attach_per_key
from paylake.sources.tables import materialize


def closing_payments(new: DataFrame, payments: DataFrame, longest: int = 7, hours: int = 168) -> DataFrame:
    """``transaction_id, alert_date, cycle_length`` of payments that close a cycle.

    Both inputs have ``transaction_id``, ``transaction_ts``, ``from_account``,
    ``to_account`` and ``landed``, a date on which the payment landed; repeated
    rows change nothing.  ``payments`` includes ``new``.  Every cycle with a new
    payment is found; others are when they lie near a new payment in time.  A
    cycle is complete when its last payment has landed.  Of a payment's cycles
    the first complete one counts, then the shortest.
    """
    span = F.expr(f"INTERVAL {hours} HOURS")
    first, last = new.agg(F.min("transaction_ts"), F.max("transaction_ts")).first()
    near = payments.where(F.col("transaction_ts").between(F.lit(first) - span, F.lit(last) + span))
    edges = near.select(F.col("transaction_id").alias("id"), F.col("transaction_ts").alias("ts"),
                        "from_account", "to_account", F.col("landed").alias("edge_landed"))
    starts = materialize(cycle_starts(near, longest, hours))
    edges = materialize(payments_around(edges, starts, longest, hours))
    begun = edges.join(starts, (F.xxhash64("from_account") == F.col("sender_hash")) & (F.col("ts") == F.col("start")))
    reached = [F.col("to_account").alias("account"), F.col("ts").alias("end"), F.col("id").alias("last")]
    chains = [materialize(begun.groupBy(F.col("from_account").alias("sender"), "start", *reached)
                          .agg(F.min("edge_landed").alias("complete")))]
    for _ in range(1, longest):
        on = ((F.col("account") == F.col("from_account")) & (F.col("ts") > F.col("end"))
              & (F.col("ts") <= F.col("start") + span))
        followed = edges.join(chains[-1], on).select(
            "sender", "start", *reached, F.greatest("complete", "edge_landed").alias("complete"))
        chains.append(materialize(followed.groupBy("sender", "start", "account", "end", "last")
                                  .agg(F.min("complete").alias("complete"))))
    closed = reduce(DataFrame.unionByName, [
        chain.where("account = sender").select("last", F.struct("complete", F.lit(length).cast("bigint").alias("length"))
                                               .alias("cycle"))
        for length, chain in enumerate(chains, 1) if length > 1])
    return (closed.groupBy(F.col("last").alias("transaction_id")).agg(F.min("cycle").alias("cycle"))
            .select("transaction_id", F.col("cycle.complete").alias("alert_date"),
                    F.col("cycle.length").alias("cycle_length")))


def cycle_starts(payments: DataFrame, longest: int, hours: int) -> DataFrame:
    """``sender_hash, start, halfway_hash`` of all payments that start a cycle.

    ``halfway_hash`` is an account where two half chains of the cycle meet; there
    may be several.  Accounts are compared by their hashes, so a few other
    payments may be among them.
    """
    span = F.expr(f"INTERVAL {hours} HOURS")
    sent = payments.select(F.xxhash64("from_account").alias("payer"), F.xxhash64("to_account").alias("payee"),
                           F.col("transaction_ts").alias("ts"))
    # Of an account's payments to another, a chain takes the first after it arrives.
    onward = sent.repartition("payer").groupBy("payer", "payee").agg(F.collect_set("ts").alias("times"))
    halves = [sent.repartition("payee").select(F.col("payer").alias("sender"), F.col("payee").alias("account"),
                                               F.col("ts").alias("start"), F.col("ts").alias("end"))]
    half = (longest + 1) // 2
    for length in range(2, half + 1):
        following = F.array_min(F.filter("times", lambda ts: ts > F.col("end")))
        step = (halves[-1].join(onward, F.col("account") == F.col("payer"))
                .select("sender", F.col("payee").alias("account"), "start", following.alias("end"))
                .where(F.col("end") <= F.col("start") + span))
        if length < half:
            step = (step.repartition("account").groupBy("account", "sender", "start").agg(F.min("end").alias("end"))
                    .select("sender", "account", "start", "end"))
        halves.append(step)
    chains = reduce(DataFrame.unionByName, [
        chain.withColumn("returns", F.lit(length <= longest // 2)) for length, chain in enumerate(halves, 1)])
    # Chains there and back link the same two accounts, so each chain is moved once and takes both parts.
    linked = chains.select(F.least("sender", "account").alias("low"), F.greatest("sender", "account").alias("high"),
                           (F.col("sender") < F.col("account")).alias("up"), "start", "end", "returns").repartition("low", "high")
    # Most pairs are linked one way only.  They are dropped before the others are sorted by time.
    pair = Window.partitionBy("low", "high")
    both_ways = (linked.withColumn("ways", F.min("up").over(pair) != F.max("up").over(pair))
                 .where(F.col("ways") | (F.col("low") == F.col("high"))))
    sender, account = (F.when(F.col("up"), F.col(one)).otherwise(F.col(other)).alias("home")
                       for one, other in (("low", "high"), ("high", "low")))
    never = F.lit(None).cast("timestamp")
    there = F.struct(sender, F.unix_micros("end").alias("at"), "start", never.alias("back"))
    back = F.struct(account, F.unix_micros("start").alias("at"), never.alias("start"),
                    F.when(F.col("returns"), F.col("end")).alias("back"))
    later = Window.partitionBy("low", "high", "home").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    return (both_ways.select("low", "high", F.inline(F.array(there, back)))
            .withColumn("back", F.min("back").over(later)).where(F.col("back") <= F.col("start") + span)
            .select(F.col("home").alias("sender_hash"), "start",
                    F.when(F.col("home") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("halfway_hash"))
            .distinct())


def payments_around(edges: DataFrame, starts: DataFrame, longest: int, hours: int) -> DataFrame:
    """The distinct ``edges`` that can be part of a cycle begun in ``starts``, and a few others.

    From its sender to the account halfway, and back, a cycle has at most half of
    ``longest`` payments.  Steps from both accounts meet after half as many.
    """
    ends = F.explode(F.array(F.xxhash64("from_account"), F.xxhash64("to_account"))).alias("account_hash")
    found = starts.select(F.explode(F.array("sender_hash", "halfway_hash")).alias("account_hash"),
                          F.col("start").alias("since"), (F.col("start") + F.expr(f"INTERVAL {hours} HOURS")).alias("until"))
    for _ in range(((longest + 1) // 2 + 1) // 2):
        accounts = found.groupBy("account_hash").agg(
            F.min("since").alias("since"), F.max("until").alias("until"), F.count(F.lit(1)).alias("payments"))
        reached = (attach_per_key(edges.select("*", ends), accounts, ["account_hash"], "payments")
                   .where(F.col("ts").between(F.col("since"), F.col("until"))))
        found = reached.select(ends, "since", "until")
    return reached.select(*edges.columns).distinct()


def scatter_gather_accounts(fact: DataFrame, hours: int = 168) -> DataFrame:
    """Pairs of accounts linked by two or more go-betweens within ``hours``.

    The first account pays each go-between, which pays the second one later.  Of
    the payments that could follow a first one only the earliest matters, as it
    fits every window that a later one fits.
    """
    span = F.expr(f"INTERVAL {hours} HOURS")
    payments = (fact.where("from_account != to_account")
                .select("from_account", "to_account", "transaction_ts").distinct())
    first = payments.select("from_account", F.col("to_account").alias("between"), F.col("transaction_ts").alias("start"))
    second = payments.select(F.col("from_account").alias("between"), "to_account", F.col("transaction_ts").alias("end"))
    pair = ["from_account", "to_account"]
    links = materialize(
        first.join(second, "between")
        .where((F.col("end") > F.col("start")) & (F.col("end") <= F.col("start") + span)
               & (F.col("from_account") != F.col("to_account")))
        .groupBy(*pair, "between", "start").agg(F.min("end").alias("end")))
    several = links.groupBy(*pair).agg(F.min("between").alias("one"), F.max("between").alias("other")).where("one != other")
    links = links.join(several.select(*pair), pair)
    windows = links.select(*pair, F.col("start").alias("window_start")).distinct()
    held = (windows.join(links, pair)
            .where((F.col("start") >= F.col("window_start")) & (F.col("end") <= F.col("window_start") + span))
            .groupBy(*pair, "window_start").agg(F.array_sort(F.collect_set("between")).alias("go_betweens")))
    count = F.size("go_betweens").cast("bigint")
    best = F.struct(count.alias("count"), (-F.unix_micros("window_start")).alias("first"))
    return (held.where(count > 1).groupBy(*pair)
            .agg(F.max_by(F.struct(count.alias("go_between_count"), "window_start", "go_betweens"), best).alias("best"))
            .select(*pair, "best.*"))
