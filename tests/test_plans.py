"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import glob
import re

import pytest
from pyspark.sql import functions as F

from paylake import jobs
from paylake.operators import quality as Q
from paylake.sources import sinks
from paylake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gate_reads_the_table_once(spark, small_dir):
    raw = jobs.raw_payments(spark, small_dir)
    plan = _plan(Q.metrics_frame(raw, Q.GATE_CHECKS))
    assert plan.count("FileScan parquet") == 1


def test_declared_rules_read_the_table_once(spark, small_dir):
    raw = jobs.raw_payments(spark, small_dir)
    rules = [c for _, c in Q.checks_from_rules(read_table(spark, small_dir, "expectation_rules"))]
    assert _plan(Q.metrics_frame(raw, rules)).count("FileScan parquet") == 1


def test_date_filter_prunes_fact_partitions(spark, small_dir, warehouse):
    jobs.fact_transactions_build(spark, small_dir, warehouse=warehouse)
    path = glob.glob(f"{warehouse}/*/fact_build/fact_transactions")[0]
    day = sinks.read_fact(spark, path).where(F.col("transaction_date") == F.lit("2026-01-05").cast("date"))
    plan = _plan(day)
    assert re.search(r"PartitionFilters: \[[^\]]*transaction_date", plan)


@pytest.mark.parametrize("report,needed", [
    (jobs.daily_of, {"timestamp", "from_bank", "payment_currency", "amount_paid", "amount_received"}),
    (jobs.flag_rate_by_tier, {"timestamp", "amount_paid", "is_laundering"}),
    (jobs.hourly_heatmap, {"timestamp"}),
])
def test_reports_read_only_needed_columns(spark, small_dir, report, needed):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(report(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>\n?", plan)
    assert schemas
    read = {field.split(":")[0] for field in re.split(r",(?![^<]*>)", schemas[0])}
    assert read == needed
    assert "IsNotNull(timestamp)" in plan


def test_no_report_runs_python(spark, small_dir):
    computed = [jobs.stg_transactions, jobs.daily_of, jobs.health_of, jobs.executive_kpis, jobs.bank_flow_heatmap,
                jobs.payment_amount_outliers, jobs.account_activity_summary, jobs.landed_raw_of,
                jobs.account_activity_sessions, jobs.near_repeat_payments, jobs.bank_volume_shifts]
    for report in computed:
        plan = _plan(report(spark, small_dir))
        assert "Scan parquet" in plan and "Exchange" in plan or report is jobs.stg_transactions
        assert "EvalPython" not in plan and "PythonUDF" not in plan, report.__name__
