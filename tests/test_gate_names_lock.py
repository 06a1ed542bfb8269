"""Gate repair, named tables, the run lock, and NaN in tested expressions."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from paylake import jobs
from paylake.operators import quality as Q
from paylake.operators import table_tests as TT
from paylake.operators.skew import join_per_key
from paylake.plans import pipeline as P
from paylake.sources import landing as L


def test_repair_splits_raw_rows(spark, warehouse, odd_dir):
    raw = jobs.raw_payments(spark, odd_dir)
    bad = jobs.gate_failure_repair(spark, odd_dir, warehouse=warehouse)
    fact = spark.read.parquet(glob.glob(warehouse + "/*/gate_repair/fact_transactions")[0])
    assert bad.count() > 0 and bad.count() + fact.count() == raw.count()
    wanted = raw.where("timestamp is null or from_bank is null or amount_paid is null or amount_paid < 0"
                       " or amount_received < 0 or is_laundering not in (0, 1)")
    assert bad.count() == wanted.count()
    checks = {name for row in bad.select("failed_checks").distinct().collect() for name in row[0]}
    assert checks <= {f"{c.expectation}:{c.column}" for c in Q.GATE_CHECKS}


def test_names_show_the_latest_rows(spark, warehouse, small_dir, odd_dir):
    for folder in (small_dir, odd_dir, odd_dir):
        listed = {r.table_name: r for r in jobs.publish_named_tables(spark, folder, warehouse).collect()}
        assert len(listed) == 12
        assert listed["transactions"].row_count == jobs.raw_payments(spark, folder).count()
        assert listed["stg_transactions"].table_type == "view"
        view = spark.sql("SELECT * FROM payments.stg_transactions")
        want = jobs.stg_transactions(spark, folder)
        assert view.exceptAll(want).count() == want.exceptAll(view).count() == 0


def test_second_run_is_refused_while_one_holds_the_lock(spark, warehouse):
    with P._only_run(spark, warehouse + "/run.lock"):
        with pytest.raises(P.RunInProgress):
            with P._only_run(spark, warehouse + "/run.lock"):
                pass
    with P._only_run(spark, warehouse + "/run.lock"):
        pass


@pytest.mark.parametrize("expression,failures", [
    ("total >= 0", 2), ("TOTAL >= 0", 2), ("0 <= total", 2), ("total < 0", 2),
    ("n > 0 OR total >= 0", 1), ("total IS NOT NULL", 1), ("total <> 5", 0)])
def test_nan_compares_false(spark, expression, failures):
    rows = spark.createDataFrame([(1, float("nan")), (0, -1.0), (1, 2.0), (None, None)], "n int, total double")
    assert TT.test_expression(rows, expression).count() == failures


def test_busy_key_stays_spread(spark):
    rows = spark.range(0, 3000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit("busy")).otherwise(F.col("id").cast("string")).alias("k"), "id")
    sizes = rows.groupBy("k").agg(F.count("*").alias("n"))
    joined = join_per_key(rows, sizes, "k", "n")
    assert joined.count() == 3000
    busy = joined.where("k = 'busy'").groupBy(F.spark_partition_id()).count().collect()
    assert len(busy) == 6 and {r.n for r in joined.where("k = 'busy'").collect()} == {1000}


def test_objects_with_one_file_name_stay_apart(spark, warehouse):
    # made-up deliveries of two banks with equal file names
    day, at = dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 3)
    deliveries = spark.createDataFrame(
        [(1, "a/p.csv", day, at, "none"), (2, "b/p.csv", day, at, "none")],
        "delivery_id long, object_path string, ingestion_date date, landed_at timestamp, codec string")
    lines = spark.createDataFrame([(d, n, f"{d}-{n}") for d in (1, 2) for n in range(3)],
                                  "delivery_id long, line_no long, line string")
    L.land_deliveries(deliveries, lines, warehouse)
    stored = sorted(open(f).read() for f in glob.glob(warehouse + "/*/*/part-*"))
    assert stored == ["1-0\n1-1\n1-2\n", "2-0\n2-1\n2-2\n"]


@pytest.mark.parametrize("micros,status", [(0, "pass"), (500_000, "warn")])
def test_freshness_limit_is_exact(spark, micros, status):
    latest = dt.datetime(2026, 3, 26) - dt.timedelta(microseconds=micros)
    raw = spark.createDataFrame([(latest,)], "timestamp timestamp")
    assert Q.source_freshness(raw, "2026-03-27 00:00:00").first().status == status
