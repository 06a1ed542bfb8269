"""Helpers shared by the text operators: reading tables, cutting lineage,
global row order, ASCII words and streaming over Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.sources.tables import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(column: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(column, UPPER, LOWER)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from stored rows, so neither a lost executor nor a
    second use repeats the work before this point.  Every call writes to a
    new folder.
    """
    path = f"{shared_dir(df.sparkSession)}/paylake/text/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_stored(large: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                rows: int = 500_000) -> DataFrame:
    """Join wide rows with stored narrow ones (ids and numbers) without moving the wide ones.

    Up to ``rows`` narrow rows, counted from the stored table, are broadcast.
    Beyond that both sides are shuffled, which gives the same result.
    """
    return large.join(F.broadcast(small) if small.count() <= rows else small, on, how)


def with_row_index(df: DataFrame, keys: list[str], name: str = "row_index") -> DataFrame:
    """Stored copy of ``df`` with each row's place, from 0, in the order of ``keys``.

    Rows are dealt out by ranges of ``keys``, so equal leading keys may spread
    over many tasks.  Only the row count of each range, one row a partition,
    is summed up centrally.  Rows equal in all ``keys`` are in any order.
    """
    placed = staged(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "ordered")
    return (placed.join(range_offsets(placed, {"_before": F.count(F.lit(1))}), "_part")
            .withColumn(name, F.col("_before") + F.col("_row"))
            .drop("_part", "_row", "_before"))


def range_offsets(placed: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """One row per ``_part`` with the totals of all parts before it."""
    from pyspark.sql import Window

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_part").agg(*[total.alias(name) for name, total in totals.items()])
    return sums.select("_part", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name)
                                  for name in totals])


def literal_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small DataFrame from driver-side configuration, without Python tasks."""
    import json

    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(parsed))


def small_batches(batches: Iterable[pa.RecordBatch], column: str,
                  limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``limit`` bytes, or are one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if row > start and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null as the empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Groups of adjacent rows equal in ``keys``, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        values = list(zip(*[batch.column(k).to_pylist() for k in keys]))
        start = 0
        for row in range(batch.num_rows + 1):
            if row < batch.num_rows and values[row] == current:
                continue
            if row > start:
                held.append(batch.slice(start, row - start))
            if row < batch.num_rows:
                if held:
                    yield pa.Table.from_batches(held)
                held, current, start = [], values[row], row
    if held:
        yield pa.Table.from_batches(held)
