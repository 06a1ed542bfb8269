"""Large landed objects are stored as several files and read back the same.
The deliveries are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import os

import pytest

from paylake.sources import csv_files
from paylake.sources import landing as L

HEADER = ['Timestamp,"From', 'Bank",a,b,c,d,e,f,g,h,i']  # a header that spans two lines
DAY = dt.date(2024, 5, 2)


def object_lines(records: int) -> list[str]:
    lines = list(HEADER)
    for i in range(records):
        text = f"2024/05/01 00:{i % 60:02},0{i},A{i},2,B,1.5,USD,1.5,USD,{{}},0"
        lines += text.format('"a\nb, ""c"""').split("\n") if i % 3 else [text.format("ACH")]
    return lines


def landed(spark, objects: dict[str, list[str]], codec: str):
    deliveries = [(i, DAY, dt.datetime(2024, 5, 2), path, codec) for i, path in enumerate(objects)]
    lines = [(i, at, line) for i, text in enumerate(objects.values()) for at, line in enumerate(text)]
    return (spark.createDataFrame(deliveries, "delivery_id bigint, ingestion_date date, landed_at timestamp, "
                                              "object_path string, codec string"),
            spark.createDataFrame(lines, "delivery_id bigint, line_no bigint, line string"))


def stored(lake: str) -> dict[str, list[str]]:
    found = {}
    for path in glob.glob(f"{lake}/ingestion_date=*/object=*/part-*"):
        read = gzip.open if path.endswith(".gz") else open
        name = os.path.basename(os.path.dirname(path))
        assert name not in found
        found[name] = read(path, "rt").read().split("\n")[:-1]
    return found


@pytest.mark.parametrize("codec", ["none", "gzip"])
def test_a_large_object_is_cut_between_records(spark, warehouse, codec):
    objects = {"x/big a+b.csv": object_lines(50), "x/small.csv": object_lines(4)}
    deliveries, lines = landed(spark, objects, codec)
    L.land_deliveries(deliveries, lines, warehouse, file_lines=20)
    files = stored(warehouse)
    big = [files[name] for name in sorted(files) if "big" in name]
    assert len(files) == len(big) + 1 == 6
    assert all(text[:2] == HEADER for text in big)
    assert big[0] + [line for text in big[1:] for line in text[2:]] == objects["x/big a+b.csv"]
    rows = csv_files.scan_all_landings(spark, warehouse)
    assert sorted(r["from_account"] for r in rows.where("reason is null").collect()) == sorted(
        f"A{i}" for n in (50, 4) for i in range(n))


def test_a_rerun_with_fewer_lines_leaves_no_old_records(spark, warehouse):
    L.land_deliveries(*landed(spark, {"x/big a+b.csv": object_lines(50)}, "none"), warehouse, file_lines=20)
    before = len(stored(warehouse))
    L.land_deliveries(*landed(spark, {"x/big a+b.csv": object_lines(15)}, "none"), warehouse, file_lines=20)
    files = stored(warehouse)
    assert len(files) == before == 5 and sum(text == HEADER for text in files.values()) == 3
    rows = csv_files.scan_all_landings(spark, warehouse).where("reason is null")
    assert sorted(r["from_account"] for r in rows.collect()) == sorted(f"A{i}" for i in range(15))
