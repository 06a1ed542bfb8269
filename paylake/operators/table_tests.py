"""Post-build tests of the built tables.

Each test returns its violating rows (or values) and passes when there are
none.  The suite runs every declared test and reports one failure count per
test; all counts are produced by one Spark job and only those counts reach
the driver.
"""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_NULL_COLUMNS = ["transaction_ts", "from_bank", "from_account", "amount_paid"]


def test_not_null(df: DataFrame, columns: list[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """Rows with a NULL in a tested column, once per broken column.

    One scan: each row carries the list of its NULL tested columns, which is
    exploded, so a row with two NULLs gives two rows.
    """
    failed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
                      lambda x: x.isNotNull())
    return (df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))
            .select(F.explode(failed).alias("failed_column"), *df.columns))


def test_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def test_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations that occur more than once; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values with no equal parent value, with their row count.

    The child is reduced to its distinct values before the anti join, so the
    join moves one row per value, not one per child row.
    """
    values = (child.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("orphan_rows")))
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return values.join(keys, column, "left_anti")


def test_relationships(relations: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Orphans of several named relations ``(name, child, column, parent, field)``."""
    parts = [orphans(child, col, parent, fld)
             .select(F.lit(name).alias("relation"),
                     F.col(col).cast("string").alias("child_value"), "orphan_rows")
             for name, child, col, parent, fld in relations]
    return reduce(DataFrame.unionByName, parts)


def expression_false(df: DataFrame, expression: str) -> Column:
    """True where ``expression`` is false; NULL passes.

    Spark takes NaN as the greatest number, so it would pass a test for being
    large enough.  Here a comparison with a NaN is false, wherever in the
    expression it stands: a row also fails if the expression is false with the NaN
    at either end of the number line, or undecided without it.  A NaN does
    differ from every number, so a test with ``<>`` may stay undecided.
    """
    def instead_of_nan(value: str) -> Column:
        text = expression
        for f in df.schema.fields:
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                text = re.sub(rf"(?i)(?<![\w.`]){re.escape(f.name)}(?![\w.(`])",
                              f"if(isnan({f.name}), {value}, {f.name})", text)
        return F.expr(text)

    plain = F.expr(expression)
    failing = [~plain, *(~instead_of_nan(f"double('{end}')") for end in ("-infinity", "infinity"))]
    if not re.search("<>|!=", expression):
        failing.append(instead_of_nan("null").isNull() & plain.isNotNull())
    return reduce(Column.__or__, [F.coalesce(f, F.lit(False)) for f in failing])


def test_expression(df: DataFrame, expression: str) -> DataFrame:
    """Rows for which ``expression`` is false."""
    return df.where(expression_false(df, expression))


# --- declared test suite -----------------------------------------------------

SUITE_SCHEMA = T.StructType([
    T.StructField("test_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("test_type", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _failing_rows(test: Row, kwargs: dict, model: DataFrame) -> Column | None:
    """The number of failing rows of a row-by-row test, as an aggregate of the
    model, or None when a named column does not exist."""
    if test["test_type"] == "not_null":
        column = test["column_name"]
        return F.count_if(F.col(column).isNull()) if column in model.columns else None
    if not kwargs.get("expression"):
        return None
    try:
        failing = expression_false(model, kwargs["expression"])
        model.select(failing).schema
    except (AnalysisException, ParseException):
        return None
    return F.count_if(failing)


def _failing_groups(test: Row, kwargs: dict, models: dict[str, DataFrame]) -> DataFrame | None:
    """One row with the failure count of a test that needs a grouping or a
    second model, or None when a named model or column does not exist."""
    rows = F.count(F.lit(1)).alias("failures")
    model, column = models[test["model_name"]], test["column_name"]
    if test["test_type"] == "unique":
        return test_unique(model, column).agg(rows) if column in model.columns else None
    if test["test_type"] == "unique_combination":
        combination = kwargs.get("combination_of_columns") or []
        known = combination and set(combination) <= set(model.columns)
        return test_unique_combination(model, combination).agg(rows) if known else None
    parent, field = models.get(kwargs.get("to")), kwargs.get("field")
    if (test["test_type"] != "relationships" or column not in model.columns or parent is None
            or field not in parent.columns):
        return None
    return orphans(model, column, parent, field).agg(
        F.coalesce(F.sum("orphan_rows"), F.lit(0)).alias("failures"))


def model_test_suite(spark: SparkSession, tests: DataFrame,
                     models: dict[str, DataFrame]) -> DataFrame:
    """Run every declared test and report failures and status per test.

    Status is 'pass' with no failures, 'fail' otherwise, and 'error' (NULL
    failures) when the model or a named column does not exist.  The test
    table is small configuration and is read on the driver; the per-test
    counts are computed together in one job.
    """
    declared = tests.orderBy("test_id").collect()
    by_row: dict[str, list[Column]] = {}  # all row-by-row tests of a model share one scan
    parts = []
    for t in declared:
        if t["model_name"] not in models:
            continue
        kwargs, name = json.loads(t["kwargs"]) if t["kwargs"] else {}, t["model_name"]
        test_id = F.lit(t["test_id"]).cast("long").alias("test_id")
        if t["test_type"] in ("not_null", "expression"):
            failures = _failing_rows(t, kwargs, models[name])
            if failures is not None:
                by_row.setdefault(name, []).append(F.struct(test_id, failures.alias("failures")))
        else:
            failures = _failing_groups(t, kwargs, models)
            if failures is not None:
                parts.append(failures.select(test_id, "failures"))
    parts += [models[name].agg(F.array(*counts).alias("_all")).select(F.inline("_all"))
              for name, counts in by_row.items()]
    counts = {}
    if parts:
        counts = {r["test_id"]: r["failures"]
                  for r in reduce(DataFrame.unionByName, parts).collect()}
    rows = []
    for t in declared:
        f = counts.get(t["test_id"])
        status = "error" if f is None else ("pass" if f == 0 else "fail")
        rows.append((t["test_id"], t["model_name"], t["test_type"], t["column_name"], f, status))
    return spark.createDataFrame(rows, SUITE_SCHEMA)
