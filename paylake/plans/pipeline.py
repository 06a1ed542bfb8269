"""The daily batch run: land, load, validate, build, test.

One Spark application chains the steps and records a row per step.  Order
and failure rules:

* landing and loading always run; the raw table is replaced before
  validation, and a failed write leaves the previous one in place;
* the validation report is saved before a failure is acted on;
* a failed validation skips the build and the tests, leaving every built
  table as it was;
* the build keeps the fact current incrementally and replaces the
  dimensions and report tables; failed tests undo nothing.

A run log in the warehouse records each day's steps.  A day that passed
validation and finished is not run again (its recorded steps are returned).
A day that failed is, so a corrected object leads to a build.  A lock
file lets only one run of a warehouse proceed; others refuse to start.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions.schemas import RAW_COLUMNS
from paylake.operators import marts as M
from paylake.operators import quality as Q
from paylake.operators import staging as S
from paylake.operators import table_tests as TT
from paylake.plans import incremental as I
from paylake.sources import landing as L
from paylake.sources import sinks
from paylake.sources.tables import try_read_parquet

STEP_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_out", T.LongType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("run_day", T.DateType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_out", T.LongType()),
])


class RunInProgress(RuntimeError):
    """Another daily run of the same warehouse has not finished."""


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _log(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _finished_steps(log: DataFrame | None, day: _dt.date) -> list[tuple] | None:
    if log is None:
        return None
    passed = log.where((F.col("step") == "validate") & (F.col("status") == "succeeded")).select("run_id")
    done = (log.where((F.col("run_day") == F.lit(day)) & (F.col("event") == "finished"))
            .join(passed, "run_id", "left_semi").select("run_id").limit(1).collect())
    if not done:
        return None
    steps = (log.where((F.col("run_id") == done[0][0]) & (F.col("event") == "step"))
             .orderBy("at").select("step", "status", "rows_out").collect())
    return [tuple(r) for r in steps]


@contextmanager
def _only_run(spark: SparkSession, path: str) -> Iterator[None]:
    """Hold the lock file at ``path``, which only one run can create."""
    context = spark.sparkContext
    lock = context._jvm.org.apache.hadoop.fs.Path(path)
    files = lock.getFileSystem(context._jsc.hadoopConfiguration())
    if not files.createNewFile(lock):
        raise RunInProgress(f"{path} exists: another run is in progress, or one was killed. "
                            "Delete that file once no run is active.")
    try:
        yield
    finally:
        files.delete(lock, False)


def build_models(staging: DataFrame, fact: DataFrame, as_of) -> dict[str, DataFrame]:
    """Dimensions from staging; report tables from the stored fact."""
    daily = M.fact_transactions_daily(fact)
    return {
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


def daily_batch_refresh(spark: SparkSession, previous_raw: DataFrame, deliveries: DataFrame,
                        lines: DataFrame, rules: DataFrame, tests: DataFrame,
                        warehouse: str, as_of=None) -> DataFrame:
    """Run one day end to end and return one row per step."""
    with _only_run(spark, warehouse + "/run.lock"):
        return _run_day(spark, previous_raw, deliveries, lines, tests, warehouse, as_of)


def _run_day(spark: SparkSession, previous_raw: DataFrame, deliveries: DataFrame, lines: DataFrame,
             tests: DataFrame, warehouse: str, as_of) -> DataFrame:
    log_path = warehouse + "/run_log"
    log = try_read_parquet(spark, log_path)
    day = L.kept_landings(deliveries).agg(F.max("ingestion_date")).first()[0]
    recorded = _finished_steps(log, day)
    if recorded is not None:
        return spark.createDataFrame(recorded, STEP_SCHEMA)
    run_id = f"{day}-{_now():%Y%m%dT%H%M%S%f}"
    _log(spark, log_path, [(day, run_id, "started", _now(), None, None, None)])
    steps: list[tuple] = []

    def step(name: str, status: str, rows: int | None) -> None:
        steps.append((name, status, rows))
        _log(spark, log_path, [(day, run_id, "step", _now(), name, status, rows)])

    try:
        # land
        summary = L.land_deliveries(deliveries, lines, warehouse + "/landing")
        step("land", "succeeded", summary.count())
        # load: raw = previously loaded rows plus the good records of the landings
        # Parsed once into a staging folder; raw and quarantine both read it.
        staged = warehouse + "/raw/parsed_incoming"
        L.parsed_landings(deliveries, lines).write.mode("overwrite").parquet(staged)
        parsed = spark.read.parquet(staged)
        raw = sinks.write_table(previous_raw.select(*RAW_COLUMNS, "ingestion_date")
                                .unionByName(L.good_records(parsed)), warehouse + "/raw/transactions")
        sinks.write_table(L.bad_records(parsed), warehouse + "/raw/transactions_quarantine")
        step("load", "succeeded", raw.count())
        # validate (the report is saved before failing)
        results = Q.validate(raw, Q.GATE_CHECKS, "raw.transactions", warehouse + "/validation_reports",
                             raise_on_failure=False)
        failed = results.where(~F.col("success")).limit(1).collect()
        step("validate", "failed" if failed else "succeeded", None)
        if failed:
            step("build", "skipped", None)
            step("test", "skipped", None)
        else:
            staging = S.stg_transactions(raw, ("ingestion_date",))
            fact_rows = S.fact_rows(staging, ("ingestion_date",))
            fact_path = warehouse + "/marts/fact_transactions"
            landed = L.with_object_path(S.fact_from_raw(
                L.good_records(parsed, ("delivery_id",)), ("ingestion_date", "delivery_id")), deliveries)
            fact = I.incremental_refresh(spark, fact_path, fact_rows.drop("ingestion_date"), landed)
            stored = {name: sinks.write_table(df, f"{warehouse}/marts/{name}")
                      for name, df in build_models(staging, fact, as_of).items()}
            stored["stg_transactions"] = staging.drop("ingestion_date")
            stored["fact_transactions"] = fact
            step("build", "succeeded", fact.count())
            outcome = TT.model_test_suite(spark, tests, stored)
            bad = outcome.where(F.col("status") != "pass").limit(1).collect()
            step("test", "failed" if bad else "succeeded", outcome.count())
    except Exception:
        _log(spark, log_path, [(day, run_id, "aborted", _now(), None, None, None)])
        raise
    _log(spark, log_path, [(day, run_id, "finished", _now(), None, None, None)])
    return spark.createDataFrame(steps, STEP_SCHEMA)
