"""Landing, load and incremental jobs against a plain-Python reference."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import hashlib
import math
import os
from functools import reduce
from urllib.parse import quote

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake import jobs
from paylake.operators import analysis as A
from paylake.operators import marts_sql as MS
from tests import landing_reference as ref
from tests.compare import assert_same_rows, duck

FACT = ["transaction_id", "transaction_ts", "transaction_date", "transaction_hour", "day_of_week",
        "from_bank", "to_bank", "from_account", "to_account", "payment_currency",
        "receiving_currency", "amount_paid", "amount_received", "payment_format",
        "is_laundering", "value_tier"]


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture()
def parsed(data_dir):
    return ref.parse(data_dir)


def _amount_text(x):
    if x is None:
        return "<null>"
    if math.isnan(x):
        return "NaN"
    return "%.6f" % x


def _fact_row(g):
    """One staged, keyed fact row from a raw landed row (None without a time)."""
    ts = g["timestamp"]
    if ts is None:
        return None
    micros = int((ts.replace(tzinfo=dt.timezone.utc)
                  - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000
    parts = [str(micros), g["from_account"] or "<null>", g["to_account"] or "<null>",
             _amount_text(g["amount_paid"])]
    key = hashlib.md5("-".join(parts).encode()).hexdigest()
    fmt = g["payment_format"]
    fmt = fmt.strip().upper() if fmt is not None else None
    paid = g["amount_paid"]
    ok = paid is not None and not math.isnan(paid)
    tier = "High" if ok and paid > 100000 else "Medium" if ok and paid > 10000 else "Standard"
    return (key, ts, ts.date(), ts.hour, ts.isoweekday() % 7 + 1, g["from_bank"], g["to_bank"],
            g["from_account"], g["to_account"], g["payment_currency"], g["receiving_currency"],
            paid, g["amount_received"], fmt, g["is_laundering"], tier)


def _stored_fact(data_dir):
    return [tuple(r) for r in duck(data_dir).execute(MS.PAYMENT_FACT_SQL).fetchall()]


def test_load_matches_reference(spark, warehouse, data_dir, parsed):
    good, _ = parsed
    want = [tuple(g[c] for c in ref.RAW) + (g["ingestion_date"],) for g in good]
    got = jobs.load_raw_from_landings(spark, data_dir, warehouse=warehouse).collect()
    assert_same_rows(got, want)


def test_quarantine_matches_reference(spark, data_dir, parsed):
    _, bad = parsed
    cols = ["delivery_id", "line_no", "field_count", "reason", "bad_column", "record_text"]
    want = [tuple(b[c] for c in cols) for b in bad]
    got = jobs.csv_bad_record_quarantine(spark, data_dir).collect()
    assert_same_rows(got, want)


def test_landing_stores_objects(spark, warehouse, data_dir):
    kept = ref.kept_landings(data_dir)
    lines = ref.lines_by_delivery(data_dir)
    got = {r.delivery_id: r for r in jobs.land_deliveries(spark, data_dir, warehouse=warehouse).collect()}
    assert set(got) == {k["delivery_id"] for k in kept}
    lake = glob.glob(os.path.join(warehouse, "*", "landing", "lake"))[0]
    for k in kept:
        texts = [t for _, t in lines[k["delivery_id"]]]
        row = got[k["delivery_id"]]
        assert row.line_count == len(texts)
        assert row.byte_count == sum(len(t.encode()) + 1 for t in texts)
        folder = os.path.join(lake, f"ingestion_date={k['ingestion_date']}",
                              "object=" + quote(k["object_path"], safe=""))
        files = sorted(f for f in glob.glob(os.path.join(folder, "part-*")))
        assert files
        stored = []
        for f in files:
            if k["codec"] == "gzip":
                assert f.endswith(".gz")
                stored += gzip.open(f, "rt", encoding="utf-8", newline="").read().split("\n")[:-1]
            else:
                stored += open(f, encoding="utf-8", newline="").read().split("\n")[:-1]
        assert stored == texts


def test_new_rows_after_high_water_mark(spark, data_dir, parsed):
    good, _ = parsed
    mark = max(r[1] for r in _stored_fact(data_dir))
    want = [f for f in map(_fact_row, good) if f is not None and f[1] > mark]
    assert_same_rows(jobs.incremental_new_rows(spark, data_dir).collect(), want)


def test_full_refresh(spark, warehouse, data_dir, parsed):
    good, _ = parsed
    want = _stored_fact(data_dir) + [f for f in map(_fact_row, good) if f is not None]
    assert_same_rows(jobs.fact_full_refresh(spark, data_dir, warehouse=warehouse).collect(), want)


def test_incremental_refresh(spark, warehouse, data_dir, parsed):
    good, _ = parsed
    fact = _stored_fact(data_dir)
    mark = max(r[1] for r in fact)
    for day in sorted({g["ingestion_date"] for g in good}):
        step = [f for g in good if g["ingestion_date"] == day
                for f in [_fact_row(g)] if f is not None and f[1] > mark]
        fact += step
        if step:
            mark = max(mark, max(f[1] for f in step))
    got = jobs.fact_incremental_refresh(spark, data_dir, warehouse=warehouse).collect()
    assert_same_rows(got, fact)
    again = jobs.fact_incremental_refresh(spark, data_dir, warehouse=warehouse).collect()
    assert_same_rows(again, fact)


def test_merge_upsert(spark, warehouse, data_dir, parsed):
    good, _ = parsed
    winners = {}
    for g in good:
        f = _fact_row(g)
        if f is None:
            continue
        order = (g["landed_at"], g["line_no"])
        if f[0] not in winners or order > winners[f[0]][0]:
            winners[f[0]] = (order, f)
    fact = _stored_fact(data_dir)
    ids = {r[0] for r in fact}
    want = [winners[r[0]][1] if r[0] in winners else r for r in fact]
    want += [f for k, (_, f) in winners.items() if k not in ids]
    got = jobs.fact_merge_upsert(spark, data_dir, warehouse=warehouse).collect()
    assert_same_rows(got, want)
    again = jobs.fact_merge_upsert(spark, data_dir, warehouse=warehouse).collect()
    assert_same_rows(again, want)


def test_high_water_mark_drops(spark, data_dir, parsed):
    good, _ = parsed
    mark = duck(data_dir).execute("SELECT max(timezone('UTC', \"timestamp\")) FROM payment_records").fetchone()[0]
    per = {}
    for g in good:
        row = per.setdefault(g["delivery_id"], [g["ingestion_date"], 0, 0, 0, 0, 0])
        row[1] += 1
        ts = g["timestamp"]
        idx = 2 if ts is None else 3 if ts < mark else 4 if ts == mark else 5
        row[idx] += 1
    want = [(k, *v) for k, v in per.items()]
    assert_same_rows(jobs.high_water_mark_drops(spark, data_dir).collect(), want)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_surrogate_key_collisions(spark, data_dir, parsed):
    good, _ = parsed
    rows = _stored_fact(data_dir) + [f for f in map(_fact_row, good) if f is not None]
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    want = []
    for key, rs in groups.items():
        differing = sorted(FACT[i] for i in range(1, 16)
                           if any(not _same(r[i], rs[0][i]) for r in rs))
        if differing:
            distinct = []
            for r in rs:
                if not any(all(_same(x, y) for x, y in zip(r, d)) for d in distinct):
                    distinct.append(r)
            want.append((key, len(rs), len(distinct), differing))
    assert_same_rows(jobs.surrogate_key_collisions(spark, data_dir).collect(), want)


def test_only_rows_of_keys_in_conflict_are_compared_in_full(spark):
    # made-up rows: a shared key, a missing one, equal copies, and zeros and NaN that count as equal
    base = spark.range(1000).select(F.col("id").cast("string").alias("transaction_id"), *[
        F.lit(1.0).alias(c) if c == "amount_paid" else F.lit("x").alias(c) for c in FACT[1:]])

    def changed(key, **values):
        row = base.limit(1).withColumn("transaction_id", F.lit(key).cast("string"))
        return row.withColumns({name: F.lit(value) for name, value in values.items()})

    rows = [changed("7", to_bank="y"), changed("7", to_bank=None), changed("8"), changed(None), changed(None, amount_paid=2.0),
            changed("nan", amount_paid=float("nan")), changed("nan", amount_paid=float("nan")),
            changed("zero", amount_paid=0.0), changed("zero", amount_paid=-0.0)]
    found = A.surrogate_key_collisions(reduce(DataFrame.unionByName, rows, base))
    assert {tuple(r)[:3] + tuple(r[3]) for r in found.collect()} == {("7", 3, 3, "to_bank"), (None, 2, 2, "amount_paid")}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan  # rows of other keys end there, before the shuffle


def test_stream_ingest_equals_batch_load(spark, warehouse, data_dir, parsed):
    good, _ = parsed
    want = [tuple(g[c] for c in ref.RAW) + (g["ingestion_date"],) for g in good]
    got = jobs.stream_landing_ingest(spark, data_dir, warehouse=warehouse).collect()
    assert_same_rows(got, want)


def test_quarantine_summary(spark, data_dir, parsed):
    _, bad = parsed
    kept = {k["delivery_id"]: k for k in ref.kept_landings(data_dir)}
    groups = {}
    for b in bad:
        groups.setdefault((b["delivery_id"], b["reason"], b["bad_column"]), []).append(b["line_no"])
    want = [(kept[d]["ingestion_date"], kept[d]["object_path"], d, reason, col, len(nos),
             min(nos), max(nos)) for (d, reason, col), nos in groups.items()]
    assert_same_rows(jobs.quarantine_summary(spark, data_dir).collect(), want)


def test_landed_files_read_back_as_the_load(spark, warehouse, data_dir, parsed):
    from paylake.sources import csv_files

    good, bad = parsed
    jobs.land_deliveries(spark, data_dir, warehouse=warehouse)
    lake = glob.glob(os.path.join(warehouse, "*", "landing", "lake"))[0]
    rows = csv_files.scan_all_landings(spark, lake)
    got = rows.where("reason IS NULL").select(*ref.RAW, "ingestion_date").collect()
    want = [tuple(g[c] for c in ref.RAW) + (g["ingestion_date"],) for g in good]
    assert_same_rows(got, want)
    got_bad = rows.where("reason IS NOT NULL").select("reason", "bad_column", "field_count").collect()
    assert_same_rows(got_bad, [(b["reason"], b["bad_column"], b["field_count"]) for b in bad])
