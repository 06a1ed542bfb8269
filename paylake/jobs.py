"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``payment_records``, ``deliveries``, ``delivery_lines``,
``expectation_rules``, ``declared_tests``, one Parquet file or folder each)
and returns a DataFrame.

Jobs that store tables (the fact, landings, raw, reports, stream state)
write below a warehouse folder derived from the input folder, inside the
shared folder named by ``spark.checkpoint.dir`` unless ``warehouse`` is
given.  Reruns over the same input reuse that folder and are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylake.functions.schemas import DAILY_COLUMNS, RAW_COLUMNS
from paylake.operators import activity as V
from paylake.operators import analysis as A
from paylake.operators import approx as X
from paylake.operators import cycles as Y
from paylake.operators import dashboards as B
from paylake.operators import drift as D
from paylake.operators import graph as G
from paylake.operators import history as H
from paylake.operators import marts as M
from paylake.operators import quality as Q
from paylake.operators import rates as U
from paylake.operators import scoring as R
from paylake.operators import settlement as N
from paylake.operators import staging as S
from paylake.operators import table_tests as TT
from paylake.plans import incremental as I
from paylake.plans import pipeline as P
from paylake.plans import repair as RP
from paylake.plans import report_refresh as RR
from paylake.sources import catalog as CT
from paylake.sources import csv_files as CF
from paylake.sources import landing as L
from paylake.sources import sinks
from paylake.sources.tables import ensure_utc, read_table, table_path, warehouse_for
from paylake.streaming import payments as ST

# Report time of the health report and of the operations headline: the
# start of the day after the newest landing a run covers.
DEFAULT_REPORT_AS_OF = "2026-04-03 00:00:00"
# Time at which the raw table's freshness is graded: the start of the day
# after its newest landing.
DEFAULT_FRESHNESS_AS_OF = "2026-03-27 00:00:00"


# --- inputs -------------------------------------------------------------------

def raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "payment_records")


def staging_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stg_transactions(raw_payments(spark, data_dir))


def fact_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows built from the raw payments (a lazy, shuffle-free projection)."""
    return S.fact_from_raw(raw_payments(spark, data_dir))


def daily_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.fact_transactions_daily(fact_of(spark, data_dir)).select(*DAILY_COLUMNS)


def health_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_REPORT_AS_OF) -> DataFrame:
    return M.rpt_daily_health(fact_of(spark, data_dir), as_of)


def landings_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, data_dir, "deliveries"), read_table(spark, data_dir, "delivery_lines")


def landed_raw_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good records of the kept landings as raw rows with ingestion_date."""
    deliveries, lines = landings_of(spark, data_dir)
    return L.good_records(L.parsed_landings(deliveries, lines))


def _stored(spark: SparkSession, data_dir: str, name: str, warehouse: str | None,
            table: DataFrame) -> DataFrame:
    """Replace the stored table ``name`` and return it."""
    return sinks.write_table(table, f"{warehouse_for(spark, data_dir, 'reports', warehouse)}/{name}")


# --- staging, fact, dimensions and reports --------------------------------------

def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged raw payments."""
    return staging_of(spark, data_dir)


def fact_transactions_build(spark: SparkSession, data_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Full build of the fact, stored partitioned by date and read back."""
    path = warehouse_for(spark, data_dir, "fact_build", warehouse) + "/fact_transactions"
    sinks.write_fact(fact_of(spark, data_dir), path, replace="all")
    return sinks.read_fact(spark, path)


def fact_by_either_bank(spark: SparkSession, data_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """The fact stored for analysts who filter by sending or by receiving bank."""
    path = warehouse_for(spark, data_dir, "fact_by_either_bank", warehouse) + "/fact_transactions"
    sinks.write_fact_by_either_bank(fact_of(spark, data_dir), path)
    return sinks.read_fact(spark, path)


def dim_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_bank(staging_of(spark, data_dir))


def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dim_currency(staging_of(spark, data_dir))


def fact_transactions_daily(spark: SparkSession, data_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    return _stored(spark, data_dir, "fact_transactions_daily", warehouse, daily_of(spark, data_dir))


def rpt_hourly_volume(spark: SparkSession, data_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    return _stored(spark, data_dir, "rpt_hourly_volume", warehouse, M.rpt_hourly_volume(fact_of(spark, data_dir)))


def rpt_currency_flow(spark: SparkSession, data_dir: str,
                      warehouse: str | None = None) -> DataFrame:
    return _stored(spark, data_dir, "rpt_currency_flow", warehouse, M.rpt_currency_flow(fact_of(spark, data_dir)))


def rpt_bank_flow_matrix(spark: SparkSession, data_dir: str,
                         warehouse: str | None = None) -> DataFrame:
    return _stored(spark, data_dir, "rpt_bank_flow_matrix", warehouse, M.rpt_bank_flow_matrix(fact_of(spark, data_dir)))


def rpt_risk_summary(spark: SparkSession, data_dir: str,
                     warehouse: str | None = None) -> DataFrame:
    return _stored(spark, data_dir, "rpt_risk_summary", warehouse, M.rpt_risk_summary(fact_of(spark, data_dir)))


def rpt_daily_health(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_REPORT_AS_OF,
                     warehouse: str | None = None) -> DataFrame:
    return _stored(spark, data_dir, "rpt_daily_health", warehouse, health_of(spark, data_dir, as_of))


def rpt_bank_daily_volume(spark: SparkSession, data_dir: str,
                          warehouse: str | None = None) -> DataFrame:
    return _stored(spark, data_dir, "rpt_bank_daily_volume", warehouse, M.rpt_bank_daily_volume(daily_of(spark, data_dir)))


# --- dashboards ---------------------------------------------------------------------

def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.executive_kpis(fact_of(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.daily_trend(fact_of(spark, data_dir))


def top_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_banks(fact_of(spark, data_dir))


def currency_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.currency_share(fact_of(spark, data_dir))


def currency_flow_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.currency_flow_heatmap(fact_of(spark, data_dir))


def operational_kpis(spark: SparkSession, data_dir: str,
                     as_of: str = DEFAULT_REPORT_AS_OF) -> DataFrame:
    fact = fact_of(spark, data_dir)
    return B.operational_kpis(fact, M.rpt_daily_health(fact, as_of))


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.hourly_heatmap(fact_of(spark, data_dir))


def daily_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.daily_record_count(health_of(spark, data_dir))


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.hourly_distribution(fact_of(spark, data_dir))


def weekly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.weekly_health(health_of(spark, data_dir))


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.risk_kpis(fact_of(spark, data_dir))


def flag_rate_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.flag_rate_by_format(fact_of(spark, data_dir))


def flag_rate_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.flag_rate_by_tier(fact_of(spark, data_dir))


def bank_flow_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bank_flow_heatmap(fact_of(spark, data_dir))


def top_suspicious_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.top_suspicious_pairs(fact_of(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.monthly_volume(fact_of(spark, data_dir))


def settlement_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.settlement_breakdown(fact_of(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.table_preview(daily_of(spark, data_dir))


def format_mix_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.format_mix_by_bank(fact_of(spark, data_dir))


# --- quality ------------------------------------------------------------------------

def raw_quality_gate(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                     raise_on_failure: bool = False) -> DataFrame:
    """The seven gating checks in one scan; the run report is appended as
    JSON before any failure is raised."""
    reports = warehouse_for(spark, data_dir, "quality", warehouse) + "/validation_reports"
    return Q.validate(raw_payments(spark, data_dir), Q.GATE_CHECKS, "payment_records",
                      reports, raise_on_failure)


def declared_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = read_table(spark, data_dir, "expectation_rules")
    return Q.declared_rule_suite(raw_payments(spark, data_dir), rules)


def source_freshness(spark: SparkSession, data_dir: str,
                     as_of: str = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    return Q.source_freshness(raw_payments(spark, data_dir), as_of)


def gate_failure_repair(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Raw rows that break a gating check, set aside so the fact can be built from the rest."""
    return RP.repair_failed_gate(raw_payments(spark, data_dir),
                                 warehouse_for(spark, data_dir, "gate_repair", warehouse))


# --- post-build tests ----------------------------------------------------------------

def test_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return TT.test_not_null(staging_of(spark, data_dir))


def test_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return TT.test_unique(health_of(spark, data_dir), "transaction_date")


def test_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    return TT.test_unique_combination(daily_of(spark, data_dir),
                                      ["transaction_date", "bank_code", "currency_code"])


def test_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = staging_of(spark, data_dir)
    fact = S.fact_rows(staging)
    daily = M.fact_transactions_daily(fact)
    banks, currencies = M.dim_bank(staging), M.dim_currency(staging)
    return TT.test_relationships([
        ("daily_bank", daily, "bank_code", banks, "bank_code"),
        ("daily_currency", daily, "currency_code", currencies, "currency_code"),
        ("volume_bank", M.rpt_bank_daily_volume(daily), "bank_code", banks, "bank_code"),
        ("flow_to_bank", M.rpt_bank_flow_matrix(fact), "to_bank", banks, "bank_code"),
    ])


def test_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    return TT.test_expression(daily_of(spark, data_dir), "total_amount_paid >= 0")


def build_models(staging: DataFrame, as_of: str = DEFAULT_REPORT_AS_OF) -> dict[str, DataFrame]:
    """Every model built from staging, by name (lazy DataFrames)."""
    fact = S.fact_rows(staging)
    daily = M.fact_transactions_daily(fact).select(*DAILY_COLUMNS)
    return {
        "stg_transactions": staging,
        "fact_transactions": fact,
        "dim_bank": M.dim_bank(staging),
        "dim_currency": M.dim_currency(staging),
        "fact_transactions_daily": daily,
        "rpt_bank_daily_volume": M.rpt_bank_daily_volume(daily),
        "rpt_hourly_volume": M.rpt_hourly_volume(fact),
        "rpt_currency_flow": M.rpt_currency_flow(fact),
        "rpt_bank_flow_matrix": M.rpt_bank_flow_matrix(fact),
        "rpt_risk_summary": M.rpt_risk_summary(fact),
        "rpt_daily_health": M.rpt_daily_health(fact, as_of),
    }


def store_models(models: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Replace every stored report table (not staging, a view, nor the fact,
    stored partitioned elsewhere) and return the stored tables."""
    stored = {}
    for name, df in models.items():
        if name in ("stg_transactions", "fact_transactions"):
            stored[name] = df
            continue
        stored[name] = sinks.write_table(df, f"{folder}/{name}")
    return stored


def model_test_suite(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and store the models, then run every declared test on them."""
    folder = warehouse_for(spark, data_dir, "models", warehouse)
    models = store_models(build_models(staging_of(spark, data_dir)), folder)
    tests = read_table(spark, data_dir, "declared_tests")
    return TT.model_test_suite(spark, tests, models)


def publish_named_tables(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         namespace: str = "payments") -> DataFrame:
    """Publish the raw table and every built model by name; list what is there."""
    raw = raw_payments(spark, data_dir)
    models = build_models(S.stg_transactions(raw))
    del models["stg_transactions"]  # a view on the raw table
    return CT.publish_tables(spark, namespace, warehouse_for(spark, data_dir, "named", warehouse),
                             {"transactions": raw} | models)


# --- landings --------------------------------------------------------------------------

def land_deliveries(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the kept landings as text objects; return their summary."""
    deliveries, lines = landings_of(spark, data_dir)
    lake = warehouse_for(spark, data_dir, "landing", warehouse) + "/lake"
    return L.land_deliveries(deliveries, lines, lake)


def load_raw(spark: SparkSession, data_dir: str, raw_path: str,
             quarantine_path: str) -> DataFrame:
    """Replace the raw table with the good records of the kept landings and
    store the bad ones in the quarantine next to it.

    Rows are first written to a new folder; the raw table is replaced only
    after that write succeeded, so a failed write leaves it as it was.
    """
    deliveries, lines = landings_of(spark, data_dir)
    parsed = L.parsed_landings(deliveries, lines)
    staged = raw_path + "_incoming"
    parsed.write.mode("overwrite").parquet(staged)
    stored = spark.read.parquet(staged)
    sinks.write_table(L.bad_records(stored), quarantine_path)
    return sinks.write_table(L.good_records(stored), raw_path)


def load_raw_from_landings(spark: SparkSession, data_dir: str,
                           warehouse: str | None = None) -> DataFrame:
    """Typed raw rows of the kept landings (bad records quarantined)."""
    root = warehouse_for(spark, data_dir, "raw_load", warehouse)
    return load_raw(spark, data_dir, root + "/raw/transactions",
                    root + "/raw/transactions_quarantine").select(*RAW_COLUMNS, "ingestion_date")


def csv_bad_record_quarantine(spark: SparkSession, data_dir: str,
                              warehouse: str | None = None) -> DataFrame:
    """Every record of the kept landings that cannot load, and why."""
    deliveries, lines = landings_of(spark, data_dir)
    return _stored(spark, data_dir, "csv_bad_record_quarantine", warehouse, L.bad_records(L.parsed_landings(deliveries, lines)))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept landing, reason and column: bad records, for the delivery team."""
    deliveries, lines = landings_of(spark, data_dir)
    return L.quarantine_summary(deliveries, L.bad_records(L.parsed_landings(deliveries, lines)))




# --- incremental maintenance of the fact -----------------------------------------------

LINEAGE = ("delivery_id", "landed_at", "line_no")


def landed_fact_of(spark: SparkSession, data_dir: str,
                   keep: tuple[str, ...] = ("ingestion_date",)) -> DataFrame:
    """Fact rows (staged and keyed) of the good records of the kept landings."""
    deliveries, lines = landings_of(spark, data_dir)
    good = L.good_records(L.parsed_landings(deliveries, lines),
                          tuple(k for k in keep if k != "ingestion_date"))
    return S.fact_from_raw(good, keep)


def incremental_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed payments strictly later than the latest payment of the fact."""
    return I.admit_after_mark(landed_fact_of(spark, data_dir, ()), fact_of(spark, data_dir))


def fact_merge_upsert(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the fact from the raw payments, then merge every landed payment
    into it by transaction_id.

    Among landed rows sharing a key, the later landing wins, then the later
    line.  Only dates with changed or inserted rows are rewritten.  The fact is
    built again only when the files of the raw table changed.
    """
    path = warehouse_for(spark, data_dir, "fact_merge", warehouse) + "/fact_transactions"
    I.build_once(spark, path, table_path(data_dir, "payment_records"), fact_of(spark, data_dir))
    delta = landed_fact_of(spark, data_dir, ("landed_at", "line_no"))
    I.merge_upsert(spark, path, delta, ["landed_at", "line_no"])
    return sinks.read_fact(spark, path)


def incremental_report_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                               as_of: str = DEFAULT_REPORT_AS_OF) -> DataFrame:
    """Merge every landed payment into the fact and refresh the reports of the
    dates it changed; returns the stored risk summary."""
    order = ["landed_at", "line_no"]
    return RR.refresh_reports(
        spark, warehouse_for(spark, data_dir, "report_refresh", warehouse), table_path(data_dir, "payment_records"),
        fact_of(spark, data_dir), landed_fact_of(spark, data_dir, tuple(order)), order, as_of)["rpt_risk_summary"]


def fact_incremental_refresh(spark: SparkSession, data_dir: str,
                             warehouse: str | None = None) -> DataFrame:
    """Apply the kept landings to the stored fact one landing date at a
    time, admitting only rows later than the high-water mark."""
    path = warehouse_for(spark, data_dir, "fact_incremental", warehouse) + "/fact_transactions"
    landed = L.with_object_path(landed_fact_of(spark, data_dir, ("ingestion_date", "delivery_id")),
                                landings_of(spark, data_dir)[0])
    return I.incremental_refresh(spark, path, fact_of(spark, data_dir), landed)


def fact_full_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild every date of the stored fact from all raw rows plus every
    kept landing, ignoring the high-water mark."""
    path = warehouse_for(spark, data_dir, "fact_full", warehouse) + "/fact_transactions"
    rows = fact_of(spark, data_dir).unionByName(landed_fact_of(spark, data_dir, ()))
    I.full_refresh(spark, path, rows)
    return sinks.read_fact(spark, path)


# --- analyses ------------------------------------------------------------------------

def duplicate_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_landing_audit(raw_payments(spark, data_dir))


def landing_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.landing_lag_profile(raw_payments(spark, data_dir))


def high_water_mark_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries, lines = landings_of(spark, data_dir)
    landed = L.good_records(L.parsed_landings(deliveries, lines), ("delivery_id",))
    return A.high_water_mark_drops(raw_payments(spark, data_dir), landed, L.kept_landings(deliveries))


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = fact_of(spark, data_dir).unionByName(landed_fact_of(spark, data_dir, ()))
    return A.surrogate_key_collisions(rows)


def bank_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.bank_net_position(fact_of(spark, data_dir))


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.account_activity_summary(fact_of(spark, data_dir))


def fan_out_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.fan_out_accounts(fact_of(spark, data_dir))


def payment_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.payment_amount_outliers(fact_of(spark, data_dir))


def top_banks_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_banks_per_day(fact_of(spark, data_dir))


def cumulative_bank_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cumulative_bank_volume(fact_of(spark, data_dir))


def currency_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.currency_week_over_week(fact_of(spark, data_dir))


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank's daily figures split into on-time, late and repeated records."""
    return A.settlement_reconciliation(raw_payments(spark, data_dir))


def settlement_netting(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The transfers that settle each date and currency between banks.  How many
    payments could not be netted, and why, is stored beside them."""
    fact = fact_of(spark, data_dir)
    _stored(spark, data_dir, "unnetted_payments", warehouse, N.unnetted_payments(fact))
    return _stored(spark, data_dir, "settlement_netting", warehouse, N.settlement_netting(fact))


def account_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.account_activity_sessions(fact_of(spark, data_dir))


def near_repeat_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.near_repeat_payments(fact_of(spark, data_dir))


def bank_volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.bank_volume_shifts(fact_of(spark, data_dir))


def period_active_parties(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Distinct banks and accounts of the last week, month and quarter, merged
    from stored daily summaries."""
    return V.period_active_parties(_stored(spark, data_dir, "party_summaries", warehouse,
                                           V.party_summaries(fact_of(spark, data_dir))))


def scatter_gather_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that pay one collecting account through several go-betweens within a week."""
    return Y.scatter_gather_accounts(fact_of(spark, data_dir))


def account_statements(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every account's payments with the net amount to date, stored by account."""
    return _stored(spark, data_dir, "account_statements", warehouse,
                   H.by_account(H.account_statements(fact_of(spark, data_dir))))


def payment_version_history(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every version of each payment and when it held.  The stored history is
    built again only when a table it comes from changed."""
    path = warehouse_for(spark, data_dir, "history", warehouse) + "/payment_versions"
    sources = [table_path(data_dir, name) for name in ("payment_records", "deliveries", "delivery_lines")]
    state = I.changed_state(spark, path, sources)
    if state is None:
        return spark.read.parquet(path)
    loaded = S.fact_from_raw(raw_payments(spark, data_dir), ("ingestion_date",))
    landed = landed_fact_of(spark, data_dir, ("ingestion_date", "landed_at", "line_no"))
    stored = sinks.write_table(H.payment_version_history(loaded, landed), path)
    I.note_state(spark, path, state)
    return stored


def landing_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """New landings whose amounts lie far from those loaded so far."""
    deliveries, lines = landings_of(spark, data_dir)
    landed = L.good_records(L.parsed_landings(deliveries, lines), ("delivery_id",))
    return D.landing_amount_drift(raw_payments(spark, data_dir), landed)


# --- US dollars ------------------------------------------------------------------------

def rated_fact_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the dollar rates of both currencies on their date."""
    return U.with_rates(fact_of(spark, data_dir), read_table(spark, data_dir, "currency_rates"))


def fact_usd_build(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The stored fact with both amounts also in US dollars.  Currency texts
    without a rate are stored beside it, with their numbers of payments."""
    root = warehouse_for(spark, data_dir, "fact_usd", warehouse)
    rated = rated_fact_of(spark, data_dir)
    sinks.write_table(U.unrated_currencies(rated), root + "/unrated_currencies")
    sinks.write_fact(U.fact_in_usd(rated), root + "/fact_transactions", replace="all",
                     extra_columns=U.USD_COLUMNS)
    return sinks.read_fact(spark, root + "/fact_transactions", U.USD_COLUMNS)


def exchange_rate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-currency payments credited more than 2% off the listed rate."""
    return U.exchange_rate_breaks(rated_fact_of(spark, data_dir))


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that send on nearly all they receive within three days."""
    return U.pass_through_accounts(U.fact_in_usd(rated_fact_of(spark, data_dir)))


# --- graphs ----------------------------------------------------------------------------

def flagged_account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.flagged_account_components(fact_of(spark, data_dir))


def flagged_cycle_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.flagged_cycle_accounts(fact_of(spark, data_dir))


def flagged_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.flagged_exposure_hops(fact_of(spark, data_dir))


def bank_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.bank_flow_rank(fact_of(spark, data_dir))


# --- approximate aggregates ------------------------------------------------------------

def approx_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_daily_health(fact_of(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.approx_amount_percentiles(fact_of(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.heavy_senders(fact_of(spark, data_dir))


# --- scores and forecasts -----------------------------------------------------------------

# Payments dated before this day train the risk model; later ones are scored.
DEFAULT_RISK_SPLIT_DATE = "2026-03-01"


def laundering_risk_scores(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                           split_date: str = DEFAULT_RISK_SPLIT_DATE) -> DataFrame:
    """Train on labelled payments before ``split_date`` and score the rest;
    the model and its report (training range, AUC reached) are stored."""
    path = warehouse_for(spark, data_dir, "risk_model", warehouse)
    scored, _ = R.train_and_score(fact_of(spark, data_dir), split_date, path)
    return scored


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_anomaly_scores(fact_of(spark, data_dir))


def bank_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bank_volume_forecast(fact_of(spark, data_dir))


# --- streams ---------------------------------------------------------------------------------

def _stream_root(spark: SparkSession, data_dir: str, job: str, warehouse: str | None) -> str:
    return warehouse_for(spark, data_dir, job, warehouse)


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{data_dir.rstrip('/')}/payment_records.parquet"
    return ST.file_stream(spark, path, raw_payments(spark, data_dir).schema)


def stream_fact_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Maintain the fact from raw rows streamed by landing date."""
    root = _stream_root(spark, data_dir, "stream_fact", warehouse)
    ST.run(_raw_stream(spark, data_dir), ST.fact_refresh_handler(spark, root), root + "/checkpoint")
    return sinks.read_fact(spark, root + "/fact_transactions")


def stream_hourly_volume(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Hourly counts and amounts from streamed raw rows, 24 h late allowance."""
    root = _stream_root(spark, data_dir, "stream_hourly", warehouse)
    ST.run(_raw_stream(spark, data_dir), ST.hourly_volume_handler(spark, root), root + "/checkpoint")
    return ST.hourly_totals(spark, root)


def stream_quality_monitor(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The seven gating checks per landing date as raw rows stream in."""
    root = _stream_root(spark, data_dir, "stream_quality", warehouse)
    ST.run(_raw_stream(spark, data_dir), ST.quality_monitor_handler(spark, root), root + "/checkpoint")
    return ST.quality_results(spark, root)


def stream_flagged_alerts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One alert per flagged payment key, at its first landing date."""
    root = _stream_root(spark, data_dir, "stream_alerts", warehouse)
    ST.run(_raw_stream(spark, data_dir), ST.flagged_alerts_handler(spark, root), root + "/checkpoint")
    return ST.alert_list(spark, root)


def account_cycle_alerts(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """One alert per payment that closes a short cycle of accounts within a week."""
    root = _stream_root(spark, data_dir, "stream_cycles", warehouse)
    ST.run(_raw_stream(spark, data_dir), ST.cycle_alerts_handler(spark, root), root + "/checkpoint")
    return ST.cycle_alerts(spark, root)


def stream_landing_ingest(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest landings from the manifest stream into raw, reruns replacing."""
    deliveries, lines = landings_of(spark, data_dir)
    root = _stream_root(spark, data_dir, "stream_landing", warehouse)
    manifest = ST.file_stream(spark, f"{data_dir.rstrip('/')}/deliveries.parquet", deliveries.schema)
    ST.run(manifest, ST.landing_ingest_handler(spark, root, lines), root + "/checkpoint")
    return ST.ingested_raw(spark, root).select(*RAW_COLUMNS, "ingestion_date")


# --- the daily run ----------------------------------------------------------------------------

def daily_batch_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                        as_of: str = DEFAULT_REPORT_AS_OF) -> DataFrame:
    """Land, load, validate, build and test one day; one row per step."""
    deliveries, lines = landings_of(spark, data_dir)
    return P.daily_batch_refresh(
        spark, raw_payments(spark, data_dir), deliveries, lines,
        read_table(spark, data_dir, "expectation_rules"), read_table(spark, data_dir, "declared_tests"),
        warehouse_for(spark, data_dir, "daily_run", warehouse), as_of)


def scan_all_landings(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Land the kept objects, then read the whole landing zone back as CSV
    files through one wildcard: typed rows with their ingestion_date and
    the reason a record cannot load (NULL when it can)."""
    land_deliveries(spark, data_dir, warehouse)
    lake = warehouse_for(spark, data_dir, "landing", warehouse) + "/lake"
    return CF.scan_all_landings(spark, lake).select(
        *RAW_COLUMNS, "ingestion_date", "field_count", "reason", "bad_column")


def bank_pair_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly payments per bank pair against the pair's trailing four-week mean."""
    return A.bank_pair_velocity(fact_of(spark, data_dir))
