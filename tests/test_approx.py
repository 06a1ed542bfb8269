"""Approximate queries stay inside their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest

from paylake import jobs
from paylake.operators import marts_sql as MS
from tests.compare import duck
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_daily_distinct_estimates(spark, data_dir):
    exact = {r[0]: r[1:] for r in duck(data_dir).execute(f"""
        WITH fact AS ({MS.PAYMENT_FACT_SQL})
        SELECT transaction_date, count(*), count(DISTINCT from_bank), count(DISTINCT to_bank),
               count(DISTINCT payment_currency) FROM fact GROUP BY 1""").fetchall()}
    got = jobs.approx_daily_health(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, *counts = exact[r.transaction_date]
        assert r.record_count == n
        for est, true in zip((r.approx_source_banks, r.approx_dest_banks, r.approx_currencies), counts):
            allowed = 1 if true < 20 else round(0.05 * true)
            assert abs(est - true) <= allowed


def test_percentiles_within_rank_tolerance(spark, data_dir):
    con = duck(data_dir)
    values = {}
    for fmt, amount in con.execute(f"""
            WITH fact AS ({MS.PAYMENT_FACT_SQL})
            SELECT payment_format, amount_paid FROM fact
            WHERE amount_paid IS NOT NULL AND NOT isnan(amount_paid)""").fetchall():
        values.setdefault(fmt, []).append(amount)
    got = {r.payment_format: r for r in jobs.approx_amount_percentiles(spark, data_dir).collect()}
    for fmt, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[fmt]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_senders_meet_bounds(spark, data_dir):
    counts = dict(duck(data_dir).execute(f"""
        WITH fact AS ({MS.PAYMENT_FACT_SQL})
        SELECT from_account, count(*) FROM fact WHERE from_account IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(counts.values())
    got = {r.from_account: r.est_count for r in jobs.approx_heavy_senders(spark, data_dir).collect()}
    for acct, c in counts.items():
        if c >= 0.0005 * total:
            assert acct in got
        if c < 0.0004 * total:
            assert acct not in got
    for acct, est in got.items():
        assert abs(est - counts[acct]) <= 0.0001 * total
