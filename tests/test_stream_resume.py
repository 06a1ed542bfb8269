"""Streams fed in two deliveries of files resume where they stopped and end
with the same result as one pass over everything."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paylake.functions.schemas import FACT_COLUMNS
from paylake.sources import sinks
from paylake.streaming import payments as ST
from paylake.streaming import payments_sql as SS
from tests.compare import assert_same_rows, duck

HANDLERS = {
    "fact": (ST.fact_refresh_handler, lambda s, r: sinks.read_fact(s, r + "/fact_transactions"),
             SS.STREAMED_FACT_SQL),
    "hourly": (ST.hourly_volume_handler, ST.hourly_totals, SS.STREAMED_HOURLY_SQL),
    "quality": (ST.quality_monitor_handler, ST.quality_results, SS.STREAMED_QUALITY_SQL),
    "cycles": (ST.cycle_alerts_handler, ST.cycle_alerts, SS.CYCLE_ALERTS_SQL),
    "alerts": (ST.flagged_alerts_handler, ST.alert_list, SS.STREAMED_ALERTS_SQL),
}


@pytest.mark.parametrize("kind", sorted(HANDLERS))
def test_two_deliveries_resume(spark, warehouse, odd_dir, kind):
    make, read, sql = HANDLERS[kind]
    raw = spark.read.parquet(os.path.join(odd_dir, "payment_records.parquet"))
    dates = sorted(r[0] for r in raw.select("ingestion_date").distinct().collect())
    cut = dates[len(dates) // 2]
    source = os.path.join(warehouse, "incoming")
    root = os.path.join(warehouse, "job")
    raw.where(F.col("ingestion_date") <= F.lit(cut)).coalesce(1).write.parquet(source + "/part1")
    stream = ST.file_stream(spark, source + "/*", raw.schema)
    ST.run(stream, make(spark, root), root + "/checkpoint")
    raw.where(F.col("ingestion_date") > F.lit(cut)).coalesce(1).write.parquet(source + "/part2")
    stream = ST.file_stream(spark, source + "/*", raw.schema)
    ST.run(stream, make(spark, root), root + "/checkpoint")
    got = read(spark, root)
    if kind == "fact":
        got = got.select(*FACT_COLUMNS)
    assert_same_rows(got.collect(), duck(odd_dir).execute(sql).fetchall())
