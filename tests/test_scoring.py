"""Scores, forecasts and the skew-safe exact selection."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from paylake import jobs
from paylake.operators import analysis as A
from paylake.operators import marts_sql as MS
from paylake.operators.skew import attach_per_key
from tests.compare import duck
from tests.conftest import data_root


def test_kth_smallest_on_a_hot_key(spark):
    # Made-up values: one key holds most rows, with many ties, so the
    # approximate bracket path (groups at or above `accuracy`) is used.
    rng = random.Random(5)
    rows = [("hot", float(rng.choice([1, 2, 2, 3, 5, 8, 10000]) + rng.randint(0, 40)))
            for _ in range(6000)]
    rows += [("cold", float(v)) for v in (4, 1, 3)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.kth) for r in A.kth_smallest(df, "k", "v", 0.5,
                                                        F.ceil(F.col("n") / 2), accuracy=200).collect()}
    for key in ("hot", "cold"):
        values = sorted(v for k, v in rows if k == key)
        n = len(values)
        assert got[key] == (n, values[math.ceil(n / 2) - 1])


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def test_anomaly_scores_cover_every_payment(spark, small_dir):
    fact = jobs.fact_of(spark, small_dir)
    scores = jobs.payment_anomaly_scores(spark, small_dir)
    assert scores.count() == fact.count()
    bounds = scores.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] < 1.0


def test_attached_values_equal_a_plain_left_join(spark):
    rows = spark.createDataFrame(
        [(i, None if i % 11 == 0 else "hot" if i % 3 else f"k{i % 200}", i % 2) for i in range(900)],
        "i int, k string, side int")
    sizes = rows.where("k IS NOT NULL AND k <> 'k3'").groupBy("k", "side").agg(F.count("*").alias("n"))
    for few in (0, 500_000):
        got = attach_per_key(rows, sizes, ["k", "side"], "n", share=10, few=few)
        assert got.columns == ["i", "k", "side", "n"]
        assert got._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == (1 if few else 2)
        plain = rows.join(sizes, ["k", "side"], "left").select(*got.columns)
        assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(
            map(tuple, plain.collect()), key=lambda r: r[0])


def test_forecast_is_same_weekday_average(spark, small_dir):
    rows = duck(small_dir).execute(f"""
        WITH fact AS ({MS.PAYMENT_FACT_SQL})
        SELECT from_bank, transaction_date, count(*),
               coalesce(sum(CASE WHEN NOT isnan(amount_paid) THEN amount_paid END), 0.0)
        FROM fact WHERE from_bank IS NOT NULL GROUP BY 1, 2""").fetchall()
    last = max(r[1] for r in rows)
    start = last - dt.timedelta(days=27)
    want = {}
    banks = {r[0] for r in rows}
    for bank in banks:
        for step in range(1, 8):
            day = last + dt.timedelta(days=step)
            same = [r for r in rows if r[0] == bank and r[1] >= start
                    and r[1].weekday() == day.weekday()]
            want[(bank, day)] = (sum(r[2] for r in same) / 4, sum(r[3] for r in same) / 4)
    got = {(r.bank_code, r.forecast_date): (r.forecast_count, r.forecast_amount)
           for r in jobs.bank_volume_forecast(spark, small_dir).collect()}
    assert set(got) == set(want)
    for key, (count, amount) in want.items():
        assert got[key][0] == pytest.approx(count)
        assert got[key][1] == pytest.approx(amount)
