"""Which files incremental maintenance touches, and recovery after a stop.
The payments are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from paylake.functions.schemas import FACT_COLUMNS, RAW_WITH_DATE_SCHEMA
from paylake.operators import staging as S
from paylake.plans import incremental as I
from paylake.sources import sinks

D = dt.datetime


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_WITH_DATE_SCHEMA)


def _row(ts, acct, paid, landed, flag=0):
    return (ts, "001", acct, "002", "B" + acct, paid, "USD", paid, "USD", "ACH", flag, landed)


BASE = [_row(D(2024, 5, 1, 10), "A1", 10.0, dt.date(2024, 5, 2)),
        _row(D(2024, 5, 2, 11), "A2", 20.0, dt.date(2024, 5, 3)),
        _row(D(2024, 5, 3, 12), "A3", 30.0, dt.date(2024, 5, 4))]
LANDED = [_row(D(2024, 5, 3, 23), "A4", 40.0, dt.date(2024, 5, 4)),   # later than the mark
          _row(D(2024, 5, 2, 9), "A5", 50.0, dt.date(2024, 5, 4)),    # late: dropped
          _row(D(2024, 5, 4, 8), "A6", 60.0, dt.date(2024, 5, 5))]


def _files(path):
    out = {}
    for day_dir in glob.glob(os.path.join(path, "transaction_date=*")):
        out[os.path.basename(day_dir)] = sorted(
            (f, os.path.getmtime(f)) for f in glob.glob(os.path.join(day_dir, "part-*")))
    return out


def test_steps_only_touch_their_dates(spark, warehouse):
    path = os.path.join(warehouse, "fact")
    base = S.fact_from_raw(_raw(spark, BASE))
    I.full_refresh(spark, path, base)
    before = _files(path)
    landed = S.fact_from_raw(_raw(spark, LANDED), ("ingestion_date",))
    fact = I.incremental_refresh(spark, path, base, landed)
    after = _files(path)
    assert sorted(r.from_account for r in fact.collect()) == ["A1", "A2", "A3", "A4", "A6"]
    for day in ("transaction_date=2024-05-01", "transaction_date=2024-05-02"):
        assert after[day] == before[day]
    assert len(after["transaction_date=2024-05-03"]) > len(before["transaction_date=2024-05-03"])
    assert "transaction_date=2024-05-04" in after
    # a rerun changes nothing
    I.incremental_refresh(spark, path, base, landed)
    assert _files(path) == after


def test_stop_mid_step_then_resume(spark, warehouse):
    path = os.path.join(warehouse, "fact")
    base = S.fact_from_raw(_raw(spark, BASE))
    I.full_refresh(spark, path, base)
    landed = S.fact_from_raw(_raw(spark, LANDED), ("ingestion_date",))
    # an interrupted attempt stored part of the 2024-05-04 step but not its progress
    partial = (landed.where(F.col("from_account") == "A4").select(*FACT_COLUMNS)
               .withColumn(I.BATCH_COLUMN, F.lit("2024-05-04")))
    sinks.write_fact(partial, path, replace="append", extra_columns=[I.BATCH_COLUMN])
    fact = I.incremental_refresh(spark, path, base, landed)
    assert sorted(r.from_account for r in fact.collect()) == ["A1", "A2", "A3", "A4", "A6"]


def test_merge_rewrites_only_changed_dates(spark, warehouse):
    path = os.path.join(warehouse, "fact")
    base = S.fact_from_raw(_raw(spark, BASE))
    sinks.write_fact(base, path, replace="all")
    before = _files(path)
    # the 2024-05-02 payment is sent again flagged, plus one new payment
    resent = [_row(D(2024, 5, 2, 11), "A2", 20.0, dt.date(2024, 5, 6), flag=1),
              _row(D(2024, 5, 6, 7), "A7", 70.0, dt.date(2024, 5, 7))]
    delta = (S.fact_from_raw(_raw(spark, resent))
             .withColumn("landed_at", F.lit(D(2024, 5, 7)))
             .withColumn("line_no", F.lit(1)))
    counts = I.merge_upsert(spark, path, delta, ["landed_at", "line_no"])
    assert counts == {"changed": 1, "inserted": 1}
    after = _files(path)
    assert after["transaction_date=2024-05-01"] == before["transaction_date=2024-05-01"]
    assert after["transaction_date=2024-05-03"] == before["transaction_date=2024-05-03"]
    assert after["transaction_date=2024-05-02"] != before["transaction_date=2024-05-02"]
    flags = {r.from_account: r.is_laundering for r in sinks.read_fact(spark, path).collect()}
    assert flags == {"A1": 0, "A2": 1, "A3": 0, "A7": 0}
    assert I.merge_upsert(spark, path, delta, ["landed_at", "line_no"]) == {"changed": 0, "inserted": 0}
    assert _files(path) == after


def test_a_merge_leaves_unchanged_rows_where_they_are(spark, warehouse, monkeypatch):
    path = os.path.join(warehouse, "fact")
    base = [*BASE, _row(D(2024, 5, 2, 12), "A8", 80.0, dt.date(2024, 5, 3))]
    sinks.write_fact(S.fact_from_raw(_raw(spark, base)), path, replace="all")
    resent = [_row(D(2024, 5, 2, 11), "A2", 20.0, dt.date(2024, 5, 6), flag=1),
              _row(D(2024, 5, 2, 7), "A7", 70.0, dt.date(2024, 5, 7))]
    moved, write = [], DataFrameWriter.parquet

    def seen(self, target, *args, **kwargs):
        if target == path:  # whether all rows are dealt out, not only those that join the stored ones
            plan = self._df._jdf.queryExecution().optimizedPlan().toString()
            moved.append("RebalancePartitions" in plan.split("Union")[0])
        return write(self, target, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", seen)
    I.merge_upsert(spark, path, S.fact_from_raw(_raw(spark, resent)).withColumn("line_no", F.lit(1)), ["line_no"])
    assert moved == [False]
    # with too many changes to send to every task, all rows are dealt out again
    monkeypatch.setattr(I, "FEW_CHANGES", 0)
    again = [_row(*r[:1], r[2], r[5], r[11], flag=2) for r in resent]
    I.merge_upsert(spark, path, S.fact_from_raw(_raw(spark, again)).withColumn("line_no", F.lit(1)), ["line_no"])
    assert moved == [False, True]
    flags = {r.from_account: r.is_laundering for r in sinks.read_fact(spark, path).collect()}
    assert flags == {"A1": 0, "A2": 2, "A3": 0, "A7": 2, "A8": 0}


@pytest.mark.parametrize("few, scans", [(I.FEW_ROWS, 1), (0, 2)])
def test_few_changes_are_merged_in_one_pass_over_the_stored_rows(spark, warehouse, monkeypatch, few, scans):
    path = os.path.join(warehouse, "fact")
    sinks.write_fact(S.fact_from_raw(_raw(spark, [*BASE, BASE[1]])), path, replace="all")  # one is stored twice
    resent = [_row(D(2024, 5, 2, 11), "A2", 20.0, dt.date(2024, 5, 6), flag=1),
              _row(D(2024, 5, 2, 7), "A9", None, dt.date(2024, 5, 7))]
    read, write = [], DataFrameWriter.parquet

    def seen(self, target, *args, **kwargs):
        if target == path:
            read.append(self._df._jdf.queryExecution().executedPlan().toString().count(f"[file:{path}"))
        return write(self, target, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", seen)
    monkeypatch.setattr(I, "FEW_ROWS", few)
    delta = S.fact_from_raw(_raw(spark, resent)).withColumn("line_no", F.lit(1))
    assert I.merge_upsert(spark, path, delta, ["line_no"]) == {"changed": 2, "inserted": 1}
    assert read == [scans]
    flags = sorted((r.from_account, r.is_laundering) for r in sinks.read_fact(spark, path).collect())
    assert flags == [("A1", 0), ("A2", 1), ("A2", 1), ("A3", 0), ("A9", 0)]
