"""Every job that reference SQL can describe returns the same rows as it."""

from __future__ import annotations

import pytest

from paylake import jobs
from paylake.operators import activity_sql as VS
from paylake.operators import analysis_sql as AS
from paylake.operators import dashboards_sql as DS
from paylake.operators import graph_sql as GS
from paylake.operators import marts_sql as MS
from paylake.operators import rates_sql as US
from paylake.streaming import payments_sql as SS
from tests.compare import assert_same_rows, duck

CASES = [
    ("stg_transactions", MS.STAGED_PAYMENTS_SQL, False),
    ("fact_transactions_build", MS.PAYMENT_FACT_SQL, False),
    ("dim_bank", MS.BANK_DIMENSION_SQL, False),
    ("dim_currency", MS.CURRENCY_DIMENSION_SQL, False),
    ("fact_transactions_daily", MS.DAILY_TOTALS_SQL, False),
    ("rpt_hourly_volume", MS.HOURLY_VOLUME_SQL, False),
    ("rpt_currency_flow", MS.CURRENCY_FLOW_SQL, False),
    ("rpt_bank_flow_matrix", MS.BANK_FLOW_SQL, False),
    ("rpt_risk_summary", MS.RISK_SUMMARY_SQL, False),
    ("rpt_daily_health", MS.DAILY_HEALTH_SQL, False),
    ("rpt_bank_daily_volume", MS.BANK_DAILY_VOLUME_SQL, False),
    ("executive_kpis", DS.HEADLINE_FIGURES_SQL, False),
    ("daily_trend", DS.DAILY_TREND_SQL, True),
    ("top_banks", DS.TOP_SENDING_BANKS_SQL, True),
    ("currency_share", DS.CURRENCY_SHARE_SQL, False),
    ("currency_flow_heatmap", DS.CURRENCY_GRID_SQL, False),
    ("operational_kpis", DS.OPERATIONS_HEADLINE_SQL, False),
    ("hourly_heatmap", DS.WEEKDAY_HOUR_GRID_SQL, False),
    ("daily_record_count", DS.DAILY_RECORD_COUNT_SQL, True),
    ("hourly_distribution", DS.HOURLY_DISTRIBUTION_SQL, False),
    ("weekly_health", DS.WEEKLY_HEALTH_SQL, False),
    ("risk_kpis", DS.RISK_HEADLINE_SQL, False),
    ("flag_rate_by_format", DS.FLAG_RATE_BY_FORMAT_SQL, False),
    ("flag_rate_by_tier", DS.FLAG_RATE_BY_TIER_SQL, False),
    ("bank_flow_heatmap", DS.BUSIEST_BANK_GRID_SQL, False),
    ("top_suspicious_pairs", DS.SUSPICIOUS_PAIRS_SQL, True),
    ("monthly_volume", DS.MONTHLY_VOLUME_SQL, True),
    ("settlement_breakdown", DS.SETTLEMENT_BREAKDOWN_SQL, False),
    ("table_preview", DS.DAILY_PREVIEW_SQL, True),
    ("format_mix_by_bank", DS.FORMAT_MIX_SQL, False),
    ("fact_usd_build", US.USD_FACT_SQL, False),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, warehouse, small_dir, odd_dir, which, name, sql, ordered):
    data_dir = small_dir if which == "small" else odd_dir
    fn = getattr(jobs, name)
    kwargs = {"warehouse": warehouse} if "warehouse" in fn.__code__.co_varnames else {}
    got = fn(spark, data_dir, **kwargs).collect()
    want = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)


ANALYSIS_CASES = [
    ("duplicate_landing_audit", AS.REPEATED_LOADS_SQL),
    ("landing_lag_profile", AS.LANDING_LAG_SQL),
    ("bank_net_position", AS.NET_POSITION_SQL),
    ("account_activity_summary", AS.ACCOUNT_ACTIVITY_SQL),
    ("fan_out_accounts", AS.FAN_OUT_SQL),
    ("payment_amount_outliers", AS.AMOUNT_OUTLIERS_SQL),
    ("top_banks_per_day", AS.DAILY_TOP_SENDERS_SQL),
    ("cumulative_bank_volume", AS.RUNNING_BANK_VOLUME_SQL),
    ("currency_week_over_week", AS.WEEKLY_CURRENCY_CHANGE_SQL),
    ("bank_pair_velocity", AS.PAIR_VELOCITY_SQL),
    ("account_activity_sessions", VS.ACTIVITY_SESSIONS_SQL),
    ("near_repeat_payments", VS.NEAR_REPEATS_SQL),
    ("bank_volume_shifts", VS.VOLUME_SHIFTS_SQL),
    ("scatter_gather_accounts", VS.GO_BETWEENS_SQL),
    ("settlement_reconciliation", US.SETTLEMENT_SQL),
    ("exchange_rate_breaks", US.RATE_BREAKS_SQL),
    ("pass_through_accounts", US.PASS_THROUGH_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name,sql", ANALYSIS_CASES, ids=[c[0] for c in ANALYSIS_CASES])
def test_analysis_matches_reference_sql(spark, small_dir, odd_dir, which, name, sql):
    data_dir = small_dir if which == "small" else odd_dir
    got = getattr(jobs, name)(spark, data_dir).collect()
    want = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(got, want)


STREAM_CASES = [
    ("stream_fact_refresh", SS.STREAMED_FACT_SQL),
    ("stream_hourly_volume", SS.STREAMED_HOURLY_SQL),
    ("stream_quality_monitor", SS.STREAMED_QUALITY_SQL),
    ("stream_flagged_alerts", SS.STREAMED_ALERTS_SQL),
    ("account_cycle_alerts", SS.CYCLE_ALERTS_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_matches_reference_sql(spark, warehouse, small_dir, odd_dir, which, name, sql):
    data_dir = small_dir if which == "small" else odd_dir
    run = getattr(jobs, name)
    first = run(spark, data_dir, warehouse=warehouse).collect()
    want = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(first, want)
    again = run(spark, data_dir, warehouse=warehouse).collect()
    assert_same_rows(again, want)


MORE_CASES = [
    ("land_deliveries", AS.KEPT_LANDINGS_SQL),
    ("account_statements", VS.ACCOUNT_STATEMENTS_SQL),
    ("settlement_netting", VS.SETTLEMENT_TRANSFERS_SQL),
    ("bank_volume_forecast", AS.SEND_FORECAST_SQL),
    ("flagged_exposure_hops", GS.EXPOSURE_HOPS_SQL),
    ("flagged_account_components", GS.FLAGGED_COMPONENTS_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
def test_more_jobs_match_reference_sql(spark, warehouse, small_dir, odd_dir, which, name, sql):
    data_dir = small_dir if which == "small" else odd_dir
    fn = getattr(jobs, name)
    kwargs = {"warehouse": warehouse} if "warehouse" in fn.__code__.co_varnames else {}
    got = fn(spark, data_dir, **kwargs).collect()
    assert_same_rows(got, duck(data_dir).execute(sql).fetchall())
