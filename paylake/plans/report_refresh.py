"""Keeping reports by date current while the fact changes.

Late payments and corrected flags touch a few dates only.  The merge names
those dates, and every report that has rows by date is computed again for them
alone.  Reports are stored partitioned by ``transaction_date``, so files of all
other dates stay as they are.

The dates are noted before the fact is rewritten and struck off after the last
report.  A run that stops in between leaves them noted, and the next run brings
the reports up to date although it finds nothing left to merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.schemas import DAILY_COLUMNS
from paylake.operators import marts as M
from paylake.plans import incremental as I
from paylake.sources import sinks
from paylake.sources.tables import try_read_parquet


def dated_reports(fact: DataFrame, as_of: str) -> dict[str, DataFrame]:
    """Every report whose rows depend on the payments of one date only."""
    daily = M.fact_transactions_daily(fact).select(*DAILY_COLUMNS)
    return {
        "fact_transactions_daily": daily,
        "rpt_bank_daily_volume": M.rpt_bank_daily_volume(daily),
        "rpt_hourly_volume": M.rpt_hourly_volume(fact),
        "rpt_risk_summary": M.rpt_risk_summary(fact),
        "rpt_daily_health": M.rpt_daily_health(fact, as_of),
    }


def refresh_reports(spark: SparkSession, root: str, source: str, build_rows: DataFrame,
                    delta: DataFrame, order: list[str], as_of: str) -> dict[str, DataFrame]:
    """Merge ``delta`` into the fact below ``root`` and refresh its reports.

    The fact and all reports are first built from ``build_rows`` when there are
    none yet or when the files at ``source`` changed.  Returns the stored
    reports.  A rerun with the same landings writes nothing.
    """
    fact_path, pending = f"{root}/fact_transactions", f"{root}/pending_dates"
    if I.build_once(spark, fact_path, source, build_rows):
        stored = sinks.read_fact(spark, fact_path)
        for name, report in dated_reports(stored, as_of).items():
            sinks.write_dated(report, f"{root}/{name}", replace="all")
        _note(spark, pending, [])
    I.merge_upsert(spark, fact_path, delta, order,
                   before_write=lambda dates: _note(spark, pending, _noted(spark, pending) | set(dates)))
    dates = _noted(spark, pending)
    if dates:
        touched = sinks.read_fact(spark, fact_path).where(F.col("transaction_date").isin(sorted(dates)))
        for name, report in dated_reports(touched, as_of).items():
            sinks.write_dated(report, f"{root}/{name}", replace="dates")
        _note(spark, pending, [])
    return {name: spark.read.parquet(f"{root}/{name}").select(*report.columns)
            for name, report in dated_reports(build_rows, as_of).items()}


def _noted(spark: SparkSession, path: str) -> set[dt.date]:
    stored = try_read_parquet(spark, path)
    return {r[0] for r in stored.collect()} if stored is not None else set()


def _note(spark: SparkSession, path: str, dates) -> None:
    sinks.write_table(spark.createDataFrame([(d,) for d in sorted(dates)], "transaction_date date").coalesce(1), path)
