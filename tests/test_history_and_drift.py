"""Payment versions, statements, go-betweens and amount drift on payments made up
for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from paylake import jobs
from paylake.functions.schemas import FACT_COLUMNS
from paylake.operators import cycles as Y
from paylake.operators import drift as D
from paylake.operators import history as H
from paylake.operators import rates as U
from tests.test_activity import START, fact, payment

DAY = START.date()
day = lambda n: DAY + dt.timedelta(days=n)


def test_versions_and_what_was_known(spark):
    nan = float("nan")
    loaded = fact(spark, [payment(landed=day(1)), payment(landed=day(1)), payment(landed=day(3)),
                          payment(landed=day(5), banks=("1", "3")), payment(landed=day(5), banks=("1", "2")),
                          payment(1, paid=nan, landed=day(1)), payment(1, paid=nan, landed=day(2))], ("ingestion_date",))
    landed = (fact(spark, [payment(landed=day(7), flag=1), payment(landed=day(7), flag=0)], ("ingestion_date",))
              .withColumn("landed_at", F.lit(START)).withColumn("line_no", F.col("is_laundering") + 5))
    history = H.payment_version_history(loaded, landed)
    found = {(r["amount_paid"] == 10, r["valid_from"]): (r["to_bank"], r["is_laundering"], r["valid_to"])
             for r in history.collect()}
    assert found == {(True, day(1)): ("2", 0, day(5)), (True, day(5)): ("3", 0, day(7)), (True, day(7)): ("2", 1, None),
                     (False, day(1)): ("2", 0, None)}
    known = lambda n: sorted((r["to_bank"], r["is_laundering"]) for r in H.payments_known_on(history, day(n)).collect())
    assert [known(n) for n in (0, 4, 6, 7)] == [[], [("2", 0)] * 2, [("2", 0), ("3", 0)], [("2", 0), ("2", 1)]]


def test_stored_history_is_left_alone_by_a_rerun(spark, small_dir, warehouse):
    files = lambda: {f: os.path.getmtime(f) for f in glob.glob(f"{warehouse}/*/history/payment_versions/part-*")}
    first = jobs.payment_version_history(spark, small_dir, warehouse=warehouse)
    before, latest = files(), first.where("valid_to is null")
    assert latest.count() == latest.select("transaction_id").distinct().count() == first.select("transaction_id").distinct().count()
    jobs.payment_version_history(spark, small_dir, warehouse=warehouse)
    assert before and files() == before


def test_one_account_is_read_without_the_others(spark, small_dir, warehouse):
    stored = jobs.account_statements(spark, small_dir, warehouse=warehouse)
    account = stored.groupBy("account").count().orderBy(F.desc("count")).first()["account"]
    path = glob.glob(f"{warehouse}/*/reports/account_statements")[0]
    own = H.statement_of(spark, path, account)
    assert own.count() == stored.where(F.col("account") == account).count() > 1
    assert "EqualTo(account" in own._jdf.queryExecution().executedPlan().toString()
    ranges = stored.groupBy(F.input_file_name()).agg(F.min("account"), F.max("account")).collect()
    assert sum(low <= account <= high for _, low, high in ranges) <= 2


def test_go_betweens_within_one_window(spark):
    hour = 60
    rows = [payment(0, "A", "M1"), payment(1 * hour, "M1", "C"), payment(100 * hour, "A", "M2"), payment(168 * hour, "M2", "C"),
            payment(200 * hour, "A", "M3"), payment(260 * hour, "M3", "C"), payment(268 * hour + 1, "M3", "C"),
            payment(5, "A", "C"), payment(9, "M1", "A"), payment(1, "X", "M1"), payment(0, "Y", "M1"), payment(300 * hour, "Y", "M2"),
            payment(301 * hour, "M2", "C")]
    found = {(r[0], r[1]): tuple(r)[2:] for r in Y.scatter_gather_accounts(fact(spark, rows)).collect()}
    assert found == {("A", "C"): (2, START, ["M1", "M2"])}


def test_cents_sent_as_dollars_are_flagged(spark):
    rnd = random.Random(4)
    usual = lambda n, by=1.0, currency="USD": [payment(paid=round(by * rnd.lognormvariate(5, 1), 2), currency=currency) for _ in range(n)]
    loaded = usual(900) + usual(60, currency="EUR") + [payment(paid=v) for v in (0.0, -5.0, float("nan"), None, 50.0, 50.0)]
    landings = {1: usual(80), 2: usual(80, 100), 3: usual(3, 100, "EUR") + [payment(paid=50.0)], 4: [payment(currency="CHF")]}
    landed = [fact(spark, rows).withColumn("delivery_id", F.lit(n).cast("bigint")) for n, rows in landings.items()]
    table = landed[0]
    for more in landed[1:]:
        table = table.unionByName(more)
    found = {(r["delivery_id"], r["currency_code"]): r for r in D.landing_amount_drift(fact(spark, loaded), table).collect()}
    assert {key: r["drifted"] for key, r in found.items()} == {
        (1, "USD"): False, (2, "USD"): True, (3, "EUR"): False, (3, "USD"): False, (4, "CHF"): None}
    amounts = defaultdict(list)
    for side, rows in (("old", loaded), *landings.items()):
        for r in rows:
            if r[7] is not None and not math.isnan(r[7]):
                amounts[side, r[8]].append(r[7])
    for (side, currency), r in found.items():
        new, old = sorted(amounts[side, currency]), sorted(amounts["old", currency])
        assert (r["landing_count"], r["history_count"]) == (len(new), len(old))
        if old:
            share = lambda values, x: sum(v <= x for v in values) / len(values)
            assert math.isclose(r["distance"], max(abs(share(new, x) - share(old, x)) for x in new + old), abs_tol=1e-12)
            assert math.isclose(r["median_ratio"], new[(len(new) - 1) // 2] / old[(len(old) - 1) // 2])


def test_statements_add_up_for_busy_and_other_accounts_alike(spark):
    rnd = random.Random(6)
    rows = [payment(rnd.randrange(4 * 1440), rnd.choice("AB"), rnd.choice("BCD"), round(rnd.uniform(1, 99), 2),
                    currency=rnd.choice(["USD", None])) for _ in range(300)]
    payments = fact(spark, rows + rows[:40])
    whole, by_day = (sorted(map(repr, H.account_statements(payments, share=share).collect())) for share in (1, 10**6))
    assert whole == by_day and len(whole) == 2 * len(set(rows))


def exchanges(table):
    plan = table._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_payments_are_moved_once_for_statements_and_versions(spark):
    loaded = fact(spark, [payment(n, landed=day(1)) for n in range(5)], ("ingestion_date",))
    landed = loaded.withColumn("landed_at", F.lit(START)).withColumn("line_no", F.lit(1).cast("bigint"))
    assert exchanges(H.payment_version_history(loaded, landed)) == 1
    assert exchanges(H.by_account(H.account_statements(loaded, share=1))) == 1


def test_payments_stay_where_they_are_when_rates_are_looked_up(spark):
    rates = spark.createDataFrame([("USD", day(0), 1.0)], "currency_code string, rate_date date, usd_per_unit double")
    rated = U.with_rates(fact(spark, [payment(), payment(currency="EUR")]), rates)
    assert exchanges(rated) == 0
    assert {(r["payment_currency"], r["paid_rate"]) for r in rated.collect()} == {("USD", 1.0), ("EUR", None)}
