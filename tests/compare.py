"""Row comparison between Spark results and reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

TABLES = ["payment_records", "deliveries", "delivery_lines", "expectation_rules", "declared_tests",
          "currency_rates"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is None:
        return ("~",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("v", v)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and a and isinstance(a[0], tuple):
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def _sort_key(row):
    return tuple(("f", round(x[1], 2)) if x[0] == "f" else x for x in row)


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False) -> None:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left.sort(key=lambda r: repr(_sort_key(r)))
        right.sort(key=lambda r: repr(_sort_key(r)))
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"column counts differ: {a} vs {b}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} column {j}: spark {a} vs sql {b}"
