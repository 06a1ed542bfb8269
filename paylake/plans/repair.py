"""Recovery from a failed quality gate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.schemas import RAW_COLUMNS
from paylake.operators import quality as Q
from paylake.operators import staging as S
from paylake.sources import sinks


def broken_checks(raw: DataFrame, checks: list[Q.Check]) -> Column:
    """The checks a row breaks, as ``expectation:column`` in byte order."""
    names = []
    for check in checks:
        if check.column is not None:
            breaks = F.coalesce(Q.breaks(check, raw.schema), F.lit(False))
            names.append(F.when(breaks, F.lit(f"{check.expectation}:{check.column}")))
    return F.array_sort(F.array_compact(F.array(*names)))


def repair_failed_gate(raw: DataFrame, root: str) -> DataFrame:
    """Quarantine raw rows that break a gating check and build the fact from the rest.

    The quarantine is stored first.  The stored fact is replaced only when the
    rest passes all seven checks; otherwise ``ValidationFailed`` is raised and
    the fact stays as it was.  The raw table is not changed.
    """
    judged = (raw.select(*RAW_COLUMNS, "ingestion_date")
              .withColumn("failed_checks", broken_checks(raw, Q.GATE_CHECKS)))
    quarantine = sinks.write_table(judged.where(F.size("failed_checks") > 0), root + "/quarantine")
    kept = judged.where(F.size("failed_checks") == 0).drop("failed_checks")
    Q.validate(kept, Q.GATE_CHECKS, "payment_records", root + "/validation_reports",
               raise_on_failure=True)
    sinks.write_fact(S.fact_from_raw(kept), root + "/fact_transactions", replace="all")
    return quarantine
