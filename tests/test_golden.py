"""Six hand-checked payments through staging, the fact, every report and the
daily run.  The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paylake.functions.schemas import RAW_WITH_DATE_SCHEMA
from paylake.operators import marts as M
from paylake.operators import staging as S
from paylake.plans import pipeline as P
from paylake.sources.tables import read_table
from tests.conftest import data_root

D = dt.datetime
HEADER = ("timestamp,from_bank,from_account,to_bank,to_account,amount_received,"
          "receiving_currency,amount_paid,payment_currency,payment_format,is_laundering")
# Made-up payments; 2022-09-03 is a Saturday.
GOLDEN = [
    (D(2022, 9, 3, 0, 10), "001", "A1", "002", "B1", 100.00, "USD", 100.00, "USD", "ACH", 0),
    (D(2022, 9, 3, 0, 50), "001", "A2", "002", "B2", 10000.00, "USD", 10000.00, "USD", " ach ", 1),
    (D(2022, 9, 3, 9, 0), "001", "A1", "003", "C1", 5.00, "USD", 0.00, "USD", "Ach", 0),
    (D(2022, 9, 3, 23, 59), "002", "B1", "001", "A1", 20000.02, "USD", 10000.01, "EUR", "Wire", 0),
    (D(2022, 9, 4, 0, 0), "002", "B2", "009", "Z1", 150000.00, "USD", 100000.00, "EUR", "Wire", 1),
    (D(2022, 9, 4, 12, 30), "003", "C1", "001", "A2", None, "USD", 100000.01, "USD", "Cheque", None),
]
GOLDEN_CSV = [
    "2022/09/04 00:00,002,B2,009,Z1,150000.00,USD,100000.00,EUR,Wire,1",
    "2022/09/04 12:30,003,C1,001,A2,,USD,100000.01,USD,Cheque,",
]


@pytest.fixture()
def raw(spark):
    rows = [r + (dt.date(2022, 9, 5),) for r in GOLDEN]
    return spark.createDataFrame(rows, RAW_WITH_DATE_SCHEMA)


@pytest.fixture()
def fact(raw):
    return S.fact_from_raw(raw)


def test_keys_tiers_and_formats(fact):
    rows = fact.orderBy("transaction_ts").collect()
    assert rows[0].transaction_id == "e1dbfa654048ab987149b4708a76dedb"
    assert [r.value_tier for r in rows] == ["Standard", "Standard", "Standard", "Medium", "Medium", "High"]
    assert [r.payment_format for r in rows] == ["ACH", "ACH", "ACH", "WIRE", "WIRE", "CHEQUE"]
    assert [r.day_of_week for r in rows] == [7, 7, 7, 7, 1, 1]


def test_dimensions(raw):
    staging = S.stg_transactions(raw)
    assert sorted(r[0] for r in M.dim_bank(staging).collect()) == ["001", "002", "003"]
    assert sorted(r[0] for r in M.dim_currency(staging).collect()) == ["EUR", "USD"]


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_daily_totals(fact):
    got = _rows(M.fact_transactions_daily(fact), "transaction_date", "bank_code")
    assert got == [
        (dt.date(2022, 9, 3), "001", "USD", 3, 10100.0, 10105.0, pytest.approx(3366.6666666666665)),
        (dt.date(2022, 9, 3), "002", "EUR", 1, 10000.01, 20000.02, 10000.01),
        (dt.date(2022, 9, 4), "002", "EUR", 1, 100000.0, 150000.0, 100000.0),
        (dt.date(2022, 9, 4), "003", "USD", 1, 100000.01, None, 100000.01),
    ]


def test_hourly_currency_bank_flow(fact):
    assert _rows(M.rpt_hourly_volume(fact), "transaction_date", "transaction_hour") == [
        (dt.date(2022, 9, 3), 0, 7, 2, 10100.0, 5050.0),
        (dt.date(2022, 9, 3), 9, 7, 1, 0.0, 0.0),
        (dt.date(2022, 9, 3), 23, 7, 1, 10000.01, 10000.01),
        (dt.date(2022, 9, 4), 0, 1, 1, 100000.0, 100000.0),
        (dt.date(2022, 9, 4), 12, 1, 1, 100000.01, 100000.01),
    ]
    flow = _rows(M.rpt_currency_flow(fact), "source_currency")
    assert flow[0][:5] == ("EUR", "USD", 2, pytest.approx(110000.01), pytest.approx(170000.02))
    assert flow[0][5] == pytest.approx(1.75)
    assert flow[1][:5] == ("USD", "USD", 4, pytest.approx(110100.01), pytest.approx(10105.0))
    assert flow[1][5] == pytest.approx(1.0)
    assert _rows(M.rpt_bank_flow_matrix(fact), "from_bank", "to_bank") == [
        ("001", "002", 2, 10100.0, 5050.0), ("001", "003", 1, 0.0, 0.0),
        ("002", "001", 1, 10000.01, 10000.01), ("002", "009", 1, 100000.0, 100000.0),
        ("003", "001", 1, 100000.01, 100000.01),
    ]


def test_risk_and_health(fact):
    assert _rows(M.rpt_risk_summary(fact), "transaction_date", "value_tier") == [
        (dt.date(2022, 9, 3), "Medium", "WIRE", 1, 10000.01, 0, 0.0),
        (dt.date(2022, 9, 3), "Standard", "ACH", 3, 10100.0, 1, 33.33),
        (dt.date(2022, 9, 4), "High", "CHEQUE", 1, 100000.01, 0, 0.0),
        (dt.date(2022, 9, 4), "Medium", "WIRE", 1, 100000.0, 1, 100.0),
    ]
    as_of = D(2022, 9, 5)
    assert _rows(M.rpt_daily_health(fact, as_of), "transaction_date") == [
        (dt.date(2022, 9, 3), 0, 23, 4, 2, 3, 2, as_of),
        (dt.date(2022, 9, 4), 0, 12, 2, 2, 2, 2, as_of),
    ]


def _landing(spark, lines, day=dt.date(2022, 9, 5)):
    deliveries = spark.createDataFrame(
        [(1, day, D(2022, 9, 5, 3), f"raw/ingestion_date={day}/p.csv", "none", "core")],
        "delivery_id bigint, ingestion_date date, landed_at timestamp, object_path string, "
        "codec string, source_system string")
    text = spark.createDataFrame([(1, i, t) for i, t in enumerate([HEADER] + lines)],
                                 "delivery_id bigint, line_no bigint, line string")
    return deliveries, text


def test_daily_run_builds_then_skips_on_bad_data(spark, warehouse):
    tests = read_table(spark, os.path.join(data_root(), "sf0.001"), "declared_tests")
    rules = read_table(spark, os.path.join(data_root(), "sf0.001"), "expectation_rules")
    previous = spark.createDataFrame([r + (dt.date(2022, 9, 4),) for r in GOLDEN[:4]],
                                     RAW_WITH_DATE_SCHEMA)
    deliveries, lines = _landing(spark, GOLDEN_CSV)
    steps = P.daily_batch_refresh(spark, previous, deliveries, lines, rules, tests, warehouse,
                                  as_of=D(2022, 9, 6))
    assert [tuple(r) for r in steps.collect()] == [
        ("land", "succeeded", 1), ("load", "succeeded", 6), ("validate", "succeeded", None),
        ("build", "succeeded", 6), ("test", "succeeded", 26)]
    fact = spark.read.parquet(warehouse + "/marts/fact_transactions")
    assert fact.count() == 6
    daily_before = sorted(tuple(r) for r in spark.read.parquet(
        warehouse + "/marts/fact_transactions_daily").collect())
    # the same day again changes nothing
    again = P.daily_batch_refresh(spark, previous, deliveries, lines, rules, tests, warehouse)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in steps.collect()]
    # a later day with a negative amount fails validation and builds nothing
    bad_day = dt.date(2022, 9, 6)
    deliveries, lines = _landing(
        spark, ["2022/09/05 10:00,001,A1,002,B1,5.00,USD,-5.00,USD,ACH,0"], bad_day)
    steps = P.daily_batch_refresh(spark, previous, deliveries, lines, rules, tests, warehouse)
    assert [tuple(r) for r in steps.collect()] == [
        ("land", "succeeded", 1), ("load", "succeeded", 5), ("validate", "failed", None),
        ("build", "skipped", None), ("test", "skipped", None)]
    assert sorted(tuple(r) for r in spark.read.parquet(
        warehouse + "/marts/fact_transactions_daily").collect()) == daily_before
    reports = spark.read.json(warehouse + "/validation_reports")
    assert reports.count() == 2
    assert reports.where(~F.col("overall_success")).count() == 1
    # a NULL sending account passes the gate but fails a staging test; the
    # build stays in place
    odd_day = dt.date(2022, 9, 7)
    deliveries, lines = _landing(
        spark, ["2022/09/06 10:00,001,,002,B1,5.00,USD,5.00,USD,ACH,0"], odd_day)
    steps = P.daily_batch_refresh(spark, previous, deliveries, lines, rules, tests, warehouse)
    assert [tuple(r) for r in steps.collect()] == [
        ("land", "succeeded", 1), ("load", "succeeded", 5), ("validate", "succeeded", None),
        ("build", "succeeded", 7), ("test", "failed", 26)]
