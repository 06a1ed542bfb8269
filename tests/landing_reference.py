"""Plain-Python reading of the CSV landings, used as a brute-force reference.

It follows the landing rules directly: keep the latest landing per date and
object, join its lines in order, parse with Python's csv module, skip the
header record, and type each field by position.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re

import duckdb
import pyarrow.parquet as pq

RAW = ["timestamp", "from_bank", "from_account", "to_bank", "to_account", "amount_received",
       "receiving_currency", "amount_paid", "payment_currency", "payment_format", "is_laundering"]
KINDS = ["ts", "s", "s", "s", "s", "f", "s", "f", "s", "s", "i"]
_DEC = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN")
_INT = re.compile(r"[+-]?\d+")


def _read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def kept_landings(data_dir):
    best = {}
    for d in _read(data_dir, "deliveries"):
        key = (d["ingestion_date"], d["object_path"])
        cur = best.get(key)
        if cur is None or (d["landed_at"], d["delivery_id"]) > (cur["landed_at"], cur["delivery_id"]):
            best[key] = d
    return list(best.values())


def lines_by_delivery(data_dir):
    out = {}
    for r in _read(data_dir, "delivery_lines"):
        out.setdefault(r["delivery_id"], []).append((r["line_no"], r["line"]))
    for v in out.values():
        v.sort()
    return out


def _typed(text, kind):
    if text is None or text == "":
        return None, True
    if kind == "s":
        return text, True
    if kind == "ts":
        for pattern, fmt in ((r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}", "%Y/%m/%d %H:%M"),
                             (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")):
            if re.fullmatch(pattern, text):
                try:
                    return dt.datetime.strptime(text, fmt), True
                except ValueError:
                    return None, False
        return None, False
    if kind == "f":
        if _DEC.fullmatch(text):
            return (math.nan if text == "NaN" else float(text)), True
        return None, False
    if _INT.fullmatch(text):
        return int(text), True
    return None, False


def parse(data_dir):
    """(good, bad): good rows as dicts with raw columns plus ingestion_date,
    delivery_id, landed_at, line_no; bad rows as quarantine dicts."""
    lines = lines_by_delivery(data_dir)
    good, bad = [], []
    for landing in kept_landings(data_dir):
        rows = lines.get(landing["delivery_id"], [])
        numbers = [n for n, _ in rows]
        texts = [t for _, t in rows]
        reader = csv.reader(io.StringIO("\n".join(texts), newline=""))
        consumed = 0
        for fields in reader:
            first, consumed = consumed, reader.line_num
            if first == 0:
                continue
            record_text = "\n".join(texts[first:consumed])
            base = {"delivery_id": landing["delivery_id"], "line_no": numbers[first]}
            if len(fields) < 11:
                bad.append({**base, "field_count": len(fields), "reason": "short_row",
                            "bad_column": None, "record_text": record_text})
                continue
            values, bad_column = {}, None
            for name, kind, text in zip(RAW, KINDS, fields[:11]):
                value, ok = _typed(text, kind)
                values[name] = value
                if not ok and bad_column is None:
                    bad_column = name
            if bad_column is not None:
                bad.append({**base, "field_count": len(fields), "reason": "bad_value",
                            "bad_column": bad_column, "record_text": record_text})
                continue
            good.append({**values, "ingestion_date": landing["ingestion_date"],
                         "landed_at": landing["landed_at"], **base})
    return good, bad


def landed_connection(good):
    """DuckDB connection where the landed good rows form ``payment_records``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("""CREATE TABLE payment_records ("timestamp" TIMESTAMPTZ, from_bank VARCHAR,
        from_account VARCHAR, to_bank VARCHAR, to_account VARCHAR, amount_received DOUBLE,
        receiving_currency VARCHAR, amount_paid DOUBLE, payment_currency VARCHAR,
        payment_format VARCHAR, is_laundering BIGINT, ingestion_date DATE, delivery_id BIGINT,
        landed_at TIMESTAMPTZ, line_no BIGINT)""")
    cols = RAW + ["ingestion_date", "delivery_id", "landed_at", "line_no"]
    rows = []
    for g in good:
        r = [g[c] for c in cols]
        if r[0] is not None:
            r[0] = r[0].replace(tzinfo=dt.timezone.utc)
        rows.append(r)
    if rows:
        con.executemany(f"INSERT INTO payment_records VALUES ({', '.join('?' * len(cols))})", rows)
    return con
