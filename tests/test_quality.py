"""Quality checks and table tests against reference SQL and brute force."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq
import pytest

from paylake import jobs
from paylake.operators import marts_sql as MS
from paylake.operators import quality_sql as QS
from tests.compare import assert_same_rows, duck

CASES = [
    ("raw_quality_gate", QS.QUALITY_GATE_SQL),
    ("source_freshness", QS.FRESHNESS_SQL),
    ("test_not_null", QS.NULL_KEY_ROWS_SQL),
    ("test_unique", QS.REPEATED_HEALTH_DATES_SQL),
    ("test_unique_combination", QS.REPEATED_DAILY_KEYS_SQL),
    ("test_relationships", QS.ORPHAN_KEYS_SQL),
    ("test_expression", QS.NEGATIVE_DAILY_TOTALS_SQL),
]


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, warehouse, data_dir, name, sql):
    fn = getattr(jobs, name)
    kwargs = {"warehouse": warehouse} if "warehouse" in fn.__code__.co_varnames else {}
    got = fn(spark, data_dir, **kwargs).collect()
    assert_same_rows(got, duck(data_dir).execute(sql).fetchall())


def _isnan(v):
    return isinstance(v, float) and math.isnan(v)


def _rule_result(rule, rows, columns):
    kw = json.loads(rule["kwargs"])
    kind = rule["expectation_type"]
    col = kw.get("column", rule["column_name"])
    n = len(rows)
    if kind == "expect_table_row_count_to_be_between":
        lo, hi = kw.get("min_value"), kw.get("max_value")
        return n, None, (lo is None or n >= lo) and (hi is None or n <= hi)
    if kind == "expect_column_to_exist":
        return None, None, col in columns
    if col not in columns:
        return None, None, False
    values = [r[col] for r in rows]
    present = [v for v in values if v is not None]
    if kind == "expect_column_values_to_not_be_null":
        bad, elements = n - len(present), n
    elif kind == "expect_column_values_to_be_positive":
        bad, elements = sum(1 for v in present if not _isnan(v) and v < 0), n
    elif kind == "expect_column_values_to_be_between":
        lo, hi = kw.get("min_value"), kw.get("max_value")

        def outside(v):
            if _isnan(v):
                return lo is not None or hi is not None
            return (lo is not None and v < lo) or (hi is not None and v > hi)

        bad, elements = sum(1 for v in present if outside(v)), n
    elif kind == "expect_column_values_to_be_in_set":
        allowed = kw["value_set"]
        bad = sum(1 for v in present if v not in allowed)
        elements = len(present)
    elif kind == "expect_column_values_to_match_regex":
        pattern = re.compile(kw["regex"].replace("$", r"\Z"))
        bad = sum(1 for v in present if not pattern.search(str(v)))
        elements = len(present)
    else:
        raise AssertionError(kind)
    return elements, bad, bad == 0


def test_declared_rule_suite_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/payment_records.parquet")
    rows, columns = table.to_pylist(), set(table.column_names)
    rules = pq.read_table(f"{data_dir}/expectation_rules.parquet").to_pylist()
    want = []
    for rule in rules:
        if not rule["enabled"]:
            continue
        elements, bad, ok = _rule_result(rule, rows, columns)
        want.append((rule["rule_id"], rule["suite_name"], rule["expectation_type"],
                     rule["column_name"], elements, bad, ok))
    assert_same_rows(jobs.declared_rule_suite(spark, data_dir).collect(), want)


MODEL_SQL = {
    "stg_transactions": MS.STAGED_PAYMENTS_SQL,
    "dim_bank": MS.BANK_DIMENSION_SQL,
    "dim_currency": MS.CURRENCY_DIMENSION_SQL,
    "fact_transactions_daily": MS.DAILY_TOTALS_SQL,
    "rpt_bank_daily_volume": MS.BANK_DAILY_VOLUME_SQL,
    "rpt_hourly_volume": MS.HOURLY_VOLUME_SQL,
    "rpt_currency_flow": MS.CURRENCY_FLOW_SQL,
    "rpt_bank_flow_matrix": MS.BANK_FLOW_SQL,
    "rpt_risk_summary": MS.RISK_SUMMARY_SQL,
    "rpt_daily_health": MS.DAILY_HEALTH_SQL,
}


def test_model_test_suite_brute_force(spark, warehouse, data_dir):
    con = duck(data_dir)
    models = {}
    for name, sql in MODEL_SQL.items():
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        models[name] = [dict(zip(cols, r)) for r in cur.fetchall()]
    want = []
    for t in pq.read_table(f"{data_dir}/declared_tests.parquet").to_pylist():
        kw = json.loads(t["kwargs"])
        rows = models.get(t["model_name"])
        col, kind = t["column_name"], t["test_type"]
        failures = None
        needs_column = kind in ("not_null", "unique", "relationships")
        runnable = rows is not None and not (needs_column and col is None)
        if runnable and (col is None or not rows or col in rows[0]):
            if kind == "not_null":
                failures = sum(1 for r in rows if r[col] is None)
            elif kind == "unique":
                counts = {}
                for r in rows:
                    if r[col] is not None:
                        counts[r[col]] = counts.get(r[col], 0) + 1
                failures = sum(1 for c in counts.values() if c > 1)
            elif kind == "unique_combination":
                counts = {}
                for r in rows:
                    key = tuple(r[c] for c in kw["combination_of_columns"])
                    counts[key] = counts.get(key, 0) + 1
                failures = sum(1 for c in counts.values() if c > 1)
            elif kind == "relationships":
                parent = {r[kw["field"]] for r in models[kw["to"]]}
                failures = sum(1 for r in rows if r[col] is not None and r[col] not in parent)
            elif kind == "expression":
                assert kw["expression"] == "total_amount_paid >= 0"
                failures = sum(1 for r in rows if r["total_amount_paid"] is not None
                               and (_isnan(r["total_amount_paid"]) or r["total_amount_paid"] < 0))
        status = "error" if failures is None else ("pass" if failures == 0 else "fail")
        want.append((t["test_id"], t["model_name"], t["test_type"], col, failures, status))
    got = jobs.model_test_suite(spark, data_dir, warehouse=warehouse).collect()
    assert_same_rows(got, want)
