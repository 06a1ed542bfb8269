"""A landing date that arrives in pieces, and tables whose replacement fails.
All payments are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylake.functions.schemas import RAW_WITH_DATE_SCHEMA
from paylake.operators import staging as S
from paylake.plans import incremental as I
from paylake.sources import sinks
from paylake.streaming import payments as ST


def _row(day, hour, account, landed):
    return (dt.datetime(2024, 5, day, hour), "001", account, "002", "B", 1.0, "USD", 1.0, "USD",
            "ACH", 0, dt.date(2024, 5, landed))


FIRST = [_row(1, 10, "A1", 2), _row(1, 20, "A2", 2)]
SECOND = [_row(1, 9, "A3", 2), _row(1, 23, "A4", 2), _row(1, 22, "late", 3), _row(2, 1, "A5", 3)]


def _accounts(df):
    return sorted(r.from_account for r in df.select("from_account").collect())


def test_streams_take_a_date_in_two_batches(spark, warehouse):
    fact = ST.fact_refresh_handler(spark, warehouse + "/fact")
    hourly = ST.hourly_volume_handler(spark, warehouse + "/hourly", "0 hours")
    quality = ST.quality_monitor_handler(spark, warehouse + "/quality")
    for batch, rows in ((0, FIRST), (1, SECOND), (1, SECOND)):  # the second is replayed
        for handle in (fact, hourly, quality):
            handle(spark.createDataFrame(rows, RAW_WITH_DATE_SCHEMA), batch)
    stored = sinks.read_fact(spark, warehouse + "/fact/fact_transactions")
    assert _accounts(stored) == ["A1", "A2", "A3", "A4", "A5"]
    assert ST.hourly_totals(spark, warehouse + "/hourly").agg(F.sum("transaction_count")).first()[0] == 5
    results = ST.quality_results(spark, warehouse + "/quality")
    assert results.count() == results.select("ingestion_date", "expectation", "column_name").distinct().count()
    assert {r.element_count for r in results.where("ingestion_date = '2024-05-02'").collect()} == {4}


def test_an_object_that_lands_later_on_a_finished_date_is_added(spark, warehouse):
    path = warehouse + "/fact"

    def landed(rows, name):
        return S.fact_from_raw(spark.createDataFrame(rows, RAW_WITH_DATE_SCHEMA),
                               ("ingestion_date",)).withColumn("object_path", F.lit(name))

    build = S.fact_from_raw(spark.createDataFrame([_row(1, 1, "A0", 1)], RAW_WITH_DATE_SCHEMA))
    one, two = landed(FIRST, "one.csv"), landed(SECOND, "two.csv")
    I.incremental_refresh(spark, path, build, one)
    for _ in range(2):
        fact = I.incremental_refresh(spark, path, build, one.unionByName(two))
        assert _accounts(fact) == ["A0", "A1", "A2", "A3", "A4", "A5"]


def test_a_failed_write_leaves_the_table_as_it_was(spark, warehouse):
    path = warehouse + "/table"
    sinks.write_table(spark.range(5), path)
    with pytest.raises(Exception):
        sinks.write_table(spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    assert sinks.write_table(spark.read.parquet(path).where("id > 1"), path).count() == 3
