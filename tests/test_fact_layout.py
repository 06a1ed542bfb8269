"""The fact stored for filters by either bank."""

from __future__ import annotations

import glob
import random

import pyarrow.parquet as pq

from paylake import jobs
from paylake.operators import marts_sql as MS
from paylake.sources import sinks
from tests.compare import assert_same_rows, duck
from tests.test_activity import fact, payment


def files_to_read(path: str, column: str, value: str) -> int:
    """Files whose statistics allow ``value`` in ``column``."""
    count = 0
    for file in glob.glob(f"{path}/*/*.parquet"):
        footer = pq.read_metadata(file)
        at = footer.schema.names.index(column)
        ranges = [footer.row_group(i).column(at).statistics for i in range(footer.num_row_groups)]
        count += any(r.has_min_max and r.min <= value <= r.max for r in ranges)
    return count


def test_filters_by_either_bank_skip_files(spark, tmp_path):
    # made-up payments of one day between 32 banks; one pair makes a third of them
    rng = random.Random(2)
    bank = lambda: f"{rng.randrange(32):03}"
    rows = [payment(i % 1440, f"s{i}", "r", banks=("007", "021") if i % 3 == 0 else (bank(), bank()))
            for i in range(6000)] + [payment(5, "s", "r", banks=(None, "003")), payment(5, "s", "r", banks=("004", None))]
    path = str(tmp_path / "fact")
    stored = fact(spark, rows).cache()
    sinks.write_fact_by_either_bank(stored, path, files=24)
    assert sorted(map(str, sinks.read_fact(spark, path).collect())) == sorted(
        map(str, stored.select(*sinks.FACT_COLUMNS).collect()))
    assert len(glob.glob(f"{path}/*/*.parquet")) >= 20
    for column in ("from_bank", "to_bank"):
        read = [files_to_read(path, column, f"{b:03}") for b in range(32) if b not in (7, 21)]
        assert sum(read) / len(read) < 8
    # the busy pair is not one file
    assert files_to_read(path, "to_bank", "021") > 6


def test_stored_rows_equal_the_fact(spark, odd_dir, warehouse):
    stored = jobs.fact_by_either_bank(spark, odd_dir, warehouse)
    assert_same_rows(stored.collect(), duck(odd_dir).execute(MS.PAYMENT_FACT_SQL).fetchall())
