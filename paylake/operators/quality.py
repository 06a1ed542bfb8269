"""Data-quality checks on the raw payments.

Every check is turned into aggregate expressions, and all checks of a run
are evaluated by a single ``agg`` over the table: one scan whatever the
number of checks.  Only the one metrics row reaches the driver; results are
small DataFrames built from it, and the run report is appended as JSON.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions import columns as C
from paylake.functions.schemas import CHECK_RESULT_SCHEMA

NOT_NULL = "expect_column_values_to_not_be_null"
POSITIVE = "expect_column_values_to_be_positive"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
REGEX = "expect_column_values_to_match_regex"
EXISTS = "expect_column_to_exist"
ROW_COUNT = "expect_table_row_count_to_be_between"


@dataclass
class Check:
    """One expectation: its type, column and arguments."""

    expectation: str
    column: str | None = None
    kwargs: dict[str, Any] = field(default_factory=dict)


# The seven checks that gate every build of the raw table.
GATE_CHECKS = [
    Check(NOT_NULL, "timestamp"),
    Check(NOT_NULL, "from_bank"),
    Check(NOT_NULL, "amount_paid"),
    Check(POSITIVE, "amount_paid"),
    Check(POSITIVE, "amount_received"),
    Check(IN_SET, "is_laundering", {"value_set": [0, 1]}),
    Check(ROW_COUNT, None, {"min_value": 1, "max_value": None}),
]


def strict_end_anchor(pattern: str) -> str:
    """Make ``$`` match only at the very end of the text.

    Java's ``$`` also matches before a final line break; ``\\z`` does not.
    Escaped dollars and dollars inside a character class are left alone.
    """
    out, i, in_class = [], 0, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(pattern[i:i + 2])
            i += 2
            continue
        if in_class:
            in_class = ch != "]"
        elif ch == "[":
            in_class = True
        elif ch == "$":
            ch = r"\z"
        out.append(ch)
        i += 1
    return "".join(out)


def _numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def _in_set(c: Column, dtype: T.DataType, values: list[Any]) -> Column:
    """Membership with numbers compared numerically and text exactly."""
    if values and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
        if _numeric(dtype):
            return c.cast("double").isin([float(v) for v in values])
        return c.try_cast("double").isin([float(v) for v in values])
    return c.cast("string").isin([str(v) for v in values])


def breaks(check: Check, schema: T.StructType) -> Column:
    """Whether a row breaks a check of one column (NULL counts as not)."""
    c, dtype, kw = F.col(check.column), schema[check.column].dataType, check.kwargs
    if check.expectation == NOT_NULL:
        return c.isNull()
    if check.expectation == POSITIVE:
        return c < 0
    if check.expectation == BETWEEN:
        lo, hi = kw.get("min_value"), kw.get("max_value")
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (c < F.lit(lo))
        if hi is not None:
            outside = outside | (c > F.lit(hi))
        if _floating(dtype) and (lo is not None or hi is not None):
            outside = outside | F.isnan(c)
        return c.isNotNull() & outside
    if check.expectation == IN_SET:
        return c.isNotNull() & ~_in_set(c, dtype, list(kw.get("value_set") or []))
    if check.expectation == REGEX:
        return c.isNotNull() & ~c.cast("string").rlike(strict_end_anchor(kw.get("regex", "")))
    raise ValueError(f"unsupported expectation {check.expectation!r}")


def _metrics(check: Check, i: int, schema: T.StructType) -> list[Column]:
    """Aggregate expressions for one check, named ``m{i}_<metric>``."""
    rows, n = F.count(F.lit(1)), f"m{i}_"
    if check.expectation == ROW_COUNT:
        return [rows.alias(n + "elements")]
    if check.expectation == EXISTS or check.column not in schema.names:
        return []
    c = F.col(check.column)
    elements = F.count(c) if check.expectation in (IN_SET, REGEX) else rows
    found = [elements.alias(n + "elements"), F.count_if(breaks(check, schema)).alias(n + "unexpected")]
    if check.expectation == POSITIVE:
        finite = C.finite_or_null(c) if _floating(schema[check.column].dataType) else c
        found += [F.min(finite).cast("double").alias(n + "min"),
                  F.max(finite).cast("double").alias(n + "max")]
    return found


@dataclass
class CheckResult:
    expectation: str
    column_name: str | None
    element_count: int | None
    unexpected_count: int | None
    unexpected_percent: float | None
    min_value: float | None
    max_value: float | None
    success: bool


def _percent_half_up(part: int, whole: int) -> float:
    if whole == 0:
        return 0.0
    return ((part * 20000 + whole) // (2 * whole)) / 100.0


def metrics_frame(df: DataFrame, checks: list[Check]) -> DataFrame | None:
    """The one-row aggregate holding every metric of ``checks`` (one scan),
    or None when no check needs to read the table."""
    exprs: list[Column] = []
    for i, chk in enumerate(checks):
        exprs += _metrics(chk, i, df.schema)
    return df.agg(*exprs) if exprs else None


def evaluate_checks(df: DataFrame, checks: list[Check]) -> list[CheckResult]:
    """Evaluate all checks with one aggregate over ``df``."""
    frame = metrics_frame(df, checks)
    metrics = frame.first().asDict() if frame is not None else {}
    present = set(df.columns)
    out = []
    for i, chk in enumerate(checks):

        def get(k: str, i: int = i) -> Any:
            return metrics.get(f"m{i}_{k}")

        if chk.expectation == ROW_COUNT:
            rows = get("elements")
            lo, hi = chk.kwargs.get("min_value"), chk.kwargs.get("max_value")
            ok = (lo is None or rows >= lo) and (hi is None or rows <= hi)
            out.append(CheckResult(chk.expectation, None, rows, None, None, None, None, ok))
            continue
        if chk.expectation == EXISTS:
            out.append(CheckResult(chk.expectation, chk.column, None, None, None, None, None,
                                   chk.column in present))
            continue
        if chk.column not in present:
            out.append(CheckResult(chk.expectation, chk.column, None, None, None, None, None, False))
            continue
        elements, unexpected = get("elements"), get("unexpected")
        out.append(CheckResult(
            chk.expectation, chk.column, elements, unexpected,
            _percent_half_up(unexpected, elements), get("min"), get("max"), unexpected == 0))
    return out


def results_frame(spark: SparkSession, results: list[CheckResult]) -> DataFrame:
    rows = [(r.expectation, r.column_name, r.element_count, r.unexpected_count,
             r.unexpected_percent, r.min_value, r.max_value, r.success) for r in results]
    return spark.createDataFrame(rows, CHECK_RESULT_SCHEMA)


class ValidationFailed(Exception):
    """Raised by the quality gate; carries the failed checks."""

    def __init__(self, failed: list[CheckResult]):
        self.failed = failed
        names = ", ".join(f"{r.expectation}({r.column_name})" for r in failed)
        super().__init__(f"{len(failed)} quality check(s) failed: {names}")


REPORT_SCHEMA = T.StructType([
    T.StructField("validation_time", T.TimestampType()),
    T.StructField("table", T.StringType()),
    T.StructField("total_expectations", T.LongType()),
    T.StructField("passed", T.LongType()),
    T.StructField("failed", T.LongType()),
    T.StructField("success_rate", T.DoubleType()),
    T.StructField("overall_success", T.BooleanType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("expectation", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("details", T.MapType(T.StringType(), T.StringType())),
    ]))),
])


def run_report(spark: SparkSession, table: str, results: list[CheckResult],
               validation_time: _dt.datetime | None = None) -> DataFrame:
    """One-row run summary with every check result nested in it."""
    passed = sum(1 for r in results if r.success)
    total = len(results)
    nested = []
    for r in results:
        details = {k: (None if v is None else str(v)) for k, v in (
            ("column", r.column_name), ("element_count", r.element_count),
            ("unexpected_count", r.unexpected_count),
            ("unexpected_percent", r.unexpected_percent),
            ("min_value", r.min_value), ("max_value", r.max_value))}
        nested.append((r.expectation, r.success, details))
    when = validation_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    row = (when, table, total, passed, total - passed,
           _percent_half_up(passed, total) if total else 0.0, passed == total, nested)
    return spark.createDataFrame([row], REPORT_SCHEMA)


def save_report(report: DataFrame, path: str) -> None:
    """Append the run report as JSON lines to the report history folder."""
    report.coalesce(1).write.mode("append").json(path)


def validate(df: DataFrame, checks: list[Check], table: str, report_path: str | None,
             raise_on_failure: bool) -> DataFrame:
    """Run ``checks``, save the report first, then fail if any check failed."""
    spark = df.sparkSession
    results = evaluate_checks(df, checks)
    if report_path is not None:
        save_report(run_report(spark, table, results), report_path)
    failed = [r for r in results if not r.success]
    if failed and raise_on_failure:
        raise ValidationFailed(failed)
    return results_frame(spark, results)


def quality_gate(raw: DataFrame, report_path: str | None = None,
                 table: str = "raw.transactions") -> DataFrame:
    """The seven gating checks; raises ``ValidationFailed`` when any fails."""
    return validate(raw, GATE_CHECKS, table, report_path, raise_on_failure=True)


# --- declared rule table ----------------------------------------------------

RULE_RESULT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("suite_name", T.StringType()),
    T.StructField("expectation_type", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("success", T.BooleanType()),
])


def checks_from_rules(rules: DataFrame) -> list[tuple[Any, Check]]:
    """Enabled rules of a rule table as checks (the table is small config)."""
    out = []
    for r in rules.where(F.col("enabled")).orderBy("rule_id").collect():
        kwargs = json.loads(r["kwargs"]) if r["kwargs"] else {}
        column = kwargs.get("column", r["column_name"])
        out.append((r, Check(r["expectation_type"], column, kwargs)))
    return out


def declared_rule_suite(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """One result per enabled rule, all column rules in one scan."""
    pairs = checks_from_rules(rules)
    results = evaluate_checks(raw, [c for _, c in pairs])
    rows = [(r["rule_id"], r["suite_name"], r["expectation_type"], r["column_name"],
             res.element_count, res.unexpected_count, res.success)
            for (r, _), res in zip(pairs, results)]
    return raw.sparkSession.createDataFrame(rows, RULE_RESULT_SCHEMA)


# --- freshness ---------------------------------------------------------------

WARN_AFTER_SECONDS = 24 * 3600
ERROR_AFTER_SECONDS = 48 * 3600


def source_freshness(raw: DataFrame, as_of: str | _dt.datetime, column: str = "timestamp",
                     warn_after: int = WARN_AFTER_SECONDS,
                     error_after: int = ERROR_AFTER_SECONDS) -> DataFrame:
    """Age of the newest event at ``as_of``, graded pass / warn / error.

    Limits are strict: an age of exactly 24 h passes.  With no event at all
    the status is ``error``.
    """
    at = F.lit(as_of).cast("timestamp")
    latest = raw.agg(F.max(column).alias("max_loaded_at"))
    age = F.unix_micros(at) - F.unix_micros(F.col("max_loaded_at"))
    status = (F.when(age.isNull() | (age > error_after * 1_000_000), "error")
              .when(age > warn_after * 1_000_000, "warn")
              .otherwise("pass"))
    return latest.select(at.alias("as_of"), "max_loaded_at",
                         F.floor(age / 1_000_000).cast("long").alias("age_seconds"),
                         status.alias("status"))



GROUPED_RESULT_COLUMNS = ["expectation", "column_name", "element_count", "unexpected_count",
                          "success"]


def evaluate_checks_by(df: DataFrame, checks: list[Check], key: str) -> DataFrame:
    """Every check per value of ``key``, as one row per (key, check).

    All checks of all groups come from one grouped aggregate; the results
    are unpivoted on the executors, so nothing passes through the driver.
    Checks on columns the table lacks are not supported here.
    """
    exprs: list[Column] = []
    for i, chk in enumerate(checks):
        exprs += _metrics(chk, i, df.schema)
    metrics = df.groupBy(key).agg(*exprs)
    rows = []
    for i, chk in enumerate(checks):
        m = f"m{i}_"
        elements = F.col(m + "elements").cast("long")
        if chk.expectation == ROW_COUNT:
            lo, hi = chk.kwargs.get("min_value"), chk.kwargs.get("max_value")
            ok = F.lit(True)
            if lo is not None:
                ok = ok & (elements >= lo)
            if hi is not None:
                ok = ok & (elements <= hi)
            unexpected, column = F.lit(None).cast("long"), F.lit(None).cast("string")
        else:
            unexpected = F.col(m + "unexpected").cast("long")
            ok, column = unexpected == 0, F.lit(chk.column)
        rows.append(F.struct(F.lit(chk.expectation).alias("expectation"), column.alias("column_name"),
                             elements.alias("element_count"), unexpected.alias("unexpected_count"),
                             ok.alias("success")))
    return metrics.select(key, F.inline(F.array(*rows)))
