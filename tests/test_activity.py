"""Activity, settlement and cycle analyses on small payments made up for the
tests, and the refresh of reports by changed date."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paylake import jobs
from paylake.functions.schemas import FACT_COLUMNS, RAW_WITH_DATE_SCHEMA
from paylake.operators import activity as V
from paylake.operators import cycles as Y
from paylake.operators import marts as M
from paylake.operators import quality as Q
from paylake.operators import settlement as N
from paylake.operators import staging as S
from paylake.operators import table_tests as TT
from paylake.plans import incremental as I
from paylake.plans import report_refresh as RR
from tests.compare import assert_same_rows

START = dt.datetime(2024, 5, 1)


def payment(minutes=0, sender="A", receiver="B", paid=10.0, banks=("1", "2"), currency="USD", flag=0, landed=None):
    at = START + dt.timedelta(minutes=minutes)
    return (at, banks[0], sender, banks[1], receiver, paid, currency, paid, currency, "ACH", flag,
            landed or at.date() + dt.timedelta(days=1))


def fact(spark, rows, keep=()):
    return S.fact_from_raw(spark.createDataFrame(rows, RAW_WITH_DATE_SCHEMA), keep)


# --- sessions, repeats, shifts, parties -------------------------------------------------------

def test_a_session_lasts_until_a_gap_of_more_than_a_day(spark):
    day = 24 * 60
    rows = [payment(0), payment(0), payment(day, "B", "A"), payment(2 * day + 1), payment(9 * day, "C", "C")]
    found = {(r["account"], r["session_start"]): tuple(r)[2:] for r in V.account_activity_sessions(fact(spark, rows)).collect()}
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    assert found == {
        ("A", at(0)): (at(day), 1, 1, None), ("A", at(2 * day + 1)): (at(2 * day + 1), 1, 0, (day + 1) * 60),
        ("B", at(0)): (at(day), 1, 1, None), ("B", at(2 * day + 1)): (at(2 * day + 1), 0, 1, (day + 1) * 60),
        ("C", at(9 * day)): (at(9 * day), 1, 1, None)}


def test_near_repeats_across_the_edges_of_groups(spark):
    rnd = random.Random(1)
    rows = [payment(rnd.randrange(200), rnd.choice("AB"), "C", round(100 * 1.004 ** rnd.randrange(9), 2)) for _ in range(150)]
    rows += [payment(5, paid=float("nan")), payment(5, paid=-1.0), payment(5, paid=1e300), payment(6, paid=1.001e300)]
    kept = {(r[0], r[2], r[4], r[7]) for r in rows if r[7] > 0}
    want = {}
    for at, sender, receiver, paid in kept:
        earlier = [o for o in kept if o[1:3] == (sender, receiver) and (o[0], o[3]) < (at, paid)
                   and at - o[0] <= dt.timedelta(minutes=30)
                   and abs(Decimal(repr(o[3])) - Decimal(repr(paid))) * 100 <= Decimal(repr(max(o[3], paid)))]
        if earlier:
            want[at, sender, receiver, paid] = len(earlier)
    found = V.near_repeat_payments(fact(spark, rows)).collect()
    assert {(r["transaction_ts"], r["from_account"], r["to_account"], r["amount_paid"]): r["earlier_count"]
            for r in found} == want and len(want) > 50


def test_a_planted_shift_is_dated_and_steady_banks_are_left_alone(spark):
    rnd, rows = random.Random(2), []
    for day in range(60):
        for bank, usual in (("steady", 20), ("other", 30), ("lost", 12 if day < 40 else 2)):
            rows += [payment(day * 1440 + i, banks=(bank, "x")) for i in range(usual * (2 if day % 7 else 1) + rnd.randint(-2, 2))]
    found = {r["bank_code"]: r for r in V.bank_volume_shifts(fact(spark, rows)).collect()}
    assert found["lost"]["shifted"] and found["lost"]["shift_date"] == START.date() + dt.timedelta(days=40)
    assert found["lost"]["share_before_pct"] > 3 * found["lost"]["share_after_pct"]
    alone = V.bank_volume_shifts(fact(spark, [payment(d * 1440) for d in range(5)])).collect()
    assert [tuple(r) for r in alone] == [("1", None, 0.0, None, None, False)]


def test_parties_of_any_period_come_from_the_summaries(spark, odd_dir, warehouse):
    rows = jobs.fact_of(spark, odd_dir)
    summaries = jobs._stored(spark, odd_dir, "party_summaries", warehouse, V.party_summaries(rows))
    by_day = defaultdict(lambda: (0, set(), set(), set()))
    for r in rows.select("transaction_date", "from_bank", "to_bank", "from_account", "to_account").collect():
        count, *sets = by_day[r[0]]
        sets = [s | {v} - {None} for s, v in zip(sets, (r[1], r[2], r[3]))]
        by_day[r[0]] = (count + 1, sets[0], sets[1], sets[2] | {r[4]} - {None})

    def near(got, first, last):
        days = [v for d, v in by_day.items() if first <= d <= last]
        assert got["record_count"] == sum(v[0] for v in days)
        for at, name in enumerate(("source_banks", "dest_banks", "accounts"), 1):
            exact = len(set().union(*(v[at] for v in days)))
            assert abs(got[f"approx_{name}"] - exact) <= max(1, round(0.05 * exact)), (name, exact)

    found = V.period_active_parties(summaries).collect()
    assert len(found) == 3 * len(by_day)
    for r in found:
        near(r, r["transaction_date"] - dt.timedelta(days=r["period_days"] - 1), r["transaction_date"])
    near(V.parties_between(summaries, dt.date(2026, 1, 9), dt.date(2026, 2, 20)).first(),
         dt.date(2026, 1, 9), dt.date(2026, 2, 20))


# --- settlement ---------------------------------------------------------------------------------

def test_transfers_clear_every_position(spark):
    rnd = random.Random(3)
    rows = [payment(i, paid=rnd.choice([0.1, 0.2, 33.333333, 1e9]), banks=(rnd.choice("ABCDEF"), rnd.choice("ABCDEF")),
                    currency=rnd.choice(["USD", "EUR"])) for i in range(400)]
    rows += rows[:50] + [payment(paid=float("nan")), payment(paid=1e20), payment(banks=(None, "A")), payment(currency=None)]
    positions = defaultdict(Decimal)
    for r in set(rows[:400]):
        positions[r[8], r[3]] += Decimal(repr(r[7]))
        positions[r[8], r[1]] -= Decimal(repr(r[7]))
    transfers = N.settlement_netting(fact(spark, rows)).collect()
    for r in transfers:
        assert r["transfer_amount"] > 0
        positions[r["currency_code"], r["from_bank"]] += r["transfer_amount"]
        positions[r["currency_code"], r["to_bank"]] -= r["transfer_amount"]
    assert not any(positions.values()) and len(transfers) < len(positions)
    assert not {(r["currency_code"], r["from_bank"]) for r in transfers} & {(r["currency_code"], r["to_bank"]) for r in transfers}
    assert {tuple(r) for r in N.unnetted_payments(fact(spark, rows)).collect()} == {
        ("unusable amount", 2), ("missing bank", 1), ("missing currency", 1)}


# --- cycles ---------------------------------------------------------------------------------------

def cycles(payments, longest, hours):
    """First complete and shortest cycle of each closing payment, following every chain."""
    found = {}

    def follow(chain):
        first, last = chain[0], chain[-1]
        if len(chain) > 1 and last[3] == first[2]:
            found[last[0]] = min(found.get(last[0], (dt.date.max, 0)), (max(p[4] for p in chain), len(chain)))
        if len(chain) < longest:
            for p in payments:
                if p[2] == last[3] and last[1] < p[1] <= first[1] + dt.timedelta(hours=hours):
                    follow([*chain, p])

    for p in payments:
        follow([p])
    return found


@pytest.mark.parametrize("longest", [2, 4, 7])
def test_cycles_match_following_every_chain(spark, longest):
    rnd = random.Random(longest)
    rows = []
    for i in range(70):
        sender, receiver = rnd.sample("ABCDEFGHIJKL", 2)
        rows.append((str(i), START + dt.timedelta(hours=rnd.randrange(400)), sender, receiver,
                     START.date() + dt.timedelta(days=rnd.randrange(20))))
    table = spark.createDataFrame(rows, "transaction_id string, transaction_ts timestamp, from_account string, "
                                        "to_account string, landed date")
    want = cycles(rows, longest, 100)
    assert want and {r[0]: tuple(r)[1:] for r in Y.closing_payments(table, table, longest, 100).collect()} == want


def test_only_payments_that_start_a_cycle_are_followed(spark, monkeypatch):
    # made-up payments: a long chain of accounts, with one cycle of three payments at its end
    hops = [(f"a{i}", f"a{i + 1}") for i in range(40)] + [("a40", "a41"), ("a41", "a39")]
    rows = [(str(i), START + dt.timedelta(hours=i), *hop, START.date()) for i, hop in enumerate(hops)]
    table = spark.createDataFrame(rows, "transaction_id string, transaction_ts timestamp, from_account string, "
                                        "to_account string, landed date")
    stored, keep = [], Y.materialize

    def counted(df):
        stored.append(keep(df))
        return stored[-1]

    monkeypatch.setattr(Y, "materialize", counted)
    assert [tuple(r) for r in Y.closing_payments(table, table).collect()] == [("41", START.date(), 3)]
    assert sum(df.count() for df in stored) < 10


def test_payments_are_read_to_find_cycles_and_not_to_follow_them(spark, warehouse, monkeypatch):
    hops = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("e", "f"), ("f", "g"), ("g", "a")]
    rows = [(str(i), START + dt.timedelta(hours=i), *hop, START.date()) for i, hop in enumerate(hops)]
    source = warehouse + "/payments"
    spark.createDataFrame(rows, "transaction_id string, transaction_ts timestamp, from_account string, "
                                "to_account string, landed date").write.parquet(source)
    reading, keep = [], Y.materialize

    def noted(df):
        reading.append(any(source in path for path in df.inputFiles()))
        return keep(df)

    monkeypatch.setattr(Y, "materialize", noted)
    table = spark.read.parquet(source)
    assert [tuple(r) for r in Y.closing_payments(table, table).collect()] == [("6", START.date(), 7)]
    assert len(reading) > 7 and sum(reading) <= 2


def test_repeated_payments_and_missing_accounts_change_no_cycle(spark):
    rnd = random.Random(1)
    rows = [(str(i), START + dt.timedelta(hours=rnd.randrange(300)), *rnd.sample("ABCDEFGH", 2), START.date())
            for i in range(40)]
    odd = [(f"from {i}", START + dt.timedelta(hours=i), None, "A", START.date()) for i in range(0, 300, 30)]
    odd += [(f"to {i}", START + dt.timedelta(hours=i), "B", None, START.date()) for i in range(5, 300, 30)]
    table = spark.createDataFrame(rows + rows + odd, "transaction_id string, transaction_ts timestamp, "
                                                     "from_account string, to_account string, landed date")
    want = cycles(rows, 5, 60)
    assert want and {r[0]: tuple(r)[1:] for r in Y.closing_payments(table, table, 5, 60).collect()} == want
    one_way = table.where("from_account < to_account")
    assert Y.closing_payments(one_way, one_way, 5, 60).collect() == []


# --- reports by changed date ------------------------------------------------------------------------

def _files(root):
    return {path: os.path.getmtime(path) for path in glob.glob(f"{root}/*/transaction_date=*/part-*")}


def test_only_reports_of_changed_dates_are_rewritten(spark, warehouse, monkeypatch):
    raw = [payment(d * 1440 + i, f"A{i}", paid=10.0 + i) for d in range(4) for i in range(3)]
    source, root = warehouse + "/raw", warehouse + "/refresh"
    spark.createDataFrame(raw, RAW_WITH_DATE_SCHEMA).write.parquet(source)
    build = fact(spark, raw)
    # one payment of the second day is sent again with a flag, and a late one joins the third
    changes = [payment(1440, "A0", paid=10.0, flag=1), payment(2 * 1440 + 7, "late", paid=2e5)]
    delta = fact(spark, changes).withColumn("line_no", F.lit(1))
    RR.refresh_reports(spark, root, source, build, delta.limit(0), ["line_no"], "2024-06-01")
    before = _files(root)
    write = RR.sinks.write_dated

    def stopped(df, path, replace="all"):
        if path.endswith("rpt_risk_summary"):
            raise OSError("stopped")
        write(df, path, replace)

    monkeypatch.setattr(RR.sinks, "write_dated", stopped)
    with pytest.raises(OSError):
        RR.refresh_reports(spark, root, source, build, delta, ["line_no"], "2024-06-01")
    monkeypatch.undo()
    reports = RR.refresh_reports(spark, root, source, build, delta, ["line_no"], "2024-06-01")
    after = _files(root)
    day = lambda path: path.split("transaction_date=")[1][:10]
    assert {day(p) for p in before.keys() ^ after.keys()} == {"2024-05-02", "2024-05-03"}
    merged = fact(spark, [r for r in raw if r[:3] != changes[0][:3]] + changes)
    for name, want in RR.dated_reports(merged, "2024-06-01").items():
        assert_same_rows(reports[name].collect(), want.select(*reports[name].columns).collect())
    RR.refresh_reports(spark, root, source, build, delta, ["line_no"], "2024-06-01")
    assert _files(root) == after


def test_the_fact_is_built_again_only_for_new_files(spark, warehouse):
    source, path = warehouse + "/raw", warehouse + "/fact"
    rows = spark.createDataFrame([payment()], RAW_WITH_DATE_SCHEMA)
    rows.write.parquet(source)
    assert I.build_once(spark, path, source, S.fact_from_raw(rows))
    assert not I.build_once(spark, path, source, S.fact_from_raw(rows))
    rows.write.mode("append").parquet(source)
    assert I.build_once(spark, path, source, S.fact_from_raw(spark.read.parquet(source)))
    assert spark.read.parquet(path).count() == 2


def test_refreshed_summary_is_that_of_the_merged_fact(spark, small_dir, warehouse):
    got = jobs.incremental_report_refresh(spark, small_dir, warehouse=warehouse)
    want = M.rpt_risk_summary(jobs.fact_merge_upsert(spark, small_dir, warehouse=warehouse))
    assert_same_rows(got.collect(), want.select(*got.columns).collect())


# --- checks ---------------------------------------------------------------------------------------------

def test_a_failed_gate_raises_after_saving_its_report(spark, warehouse):
    raw = spark.createDataFrame([payment(), payment(paid=-1.0)], RAW_WITH_DATE_SCHEMA)
    with pytest.raises(Q.ValidationFailed):
        Q.quality_gate(raw, warehouse + "/reports")
    report = spark.read.json(warehouse + "/reports").collect()
    assert len(report) == 1 and report[0]["failed"] == 2 and not report[0]["overall_success"]


@pytest.mark.parametrize("expression,failing", [
    ("a >= 0", 2), ("a + 1 >= 0", 2), ("abs(a) >= 0", 1), ("0 <= a", 2), ("a >= 0 or b = 1", 1),
    ("a > 0 and b = 1", 2), ("b = 1", 1)])
def test_a_nan_fails_whatever_depends_on_it(spark, expression, failing):
    rows = spark.createDataFrame([(1.0, 1), (float("nan"), 2), (None, 1), (-5.0, 1)], "a double, b int")
    assert TT.test_expression(rows, expression).count() == failing


def test_payments_without_a_neighbour_are_not_compared(spark):
    late = 24 * 60 - 10  # the next payment comes after midnight
    rows = [payment(600), payment(625), payment(900), payment(600, "C"), payment(late, "D"), payment(late + 20, "D")]
    left = V.with_near_neighbours(fact(spark, rows), ["from_account", "to_account", "payment_currency"])
    assert sorted((r["from_account"], r["transaction_hour"]) for r in left.collect()) == [
        ("A", 10), ("A", 10), ("D", 0), ("D", 23)]
    assert V.near_repeat_payments(fact(spark, rows)).count() == 2


def test_sessions_move_digests_and_not_whole_rows(spark):
    rows = [payment(0, banks=("1", None)), payment(0, banks=(None, "1")), payment(0, banks=("1", None))]
    sessions = V.account_activity_sessions(fact(spark, rows))
    assert {(r["account"], r["sent_count"]) for r in sessions.collect()} == {("A", 2), ("B", 0)}
    plan = sessions._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[[^]]*payment_format", plan)
