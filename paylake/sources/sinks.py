"""Writing built tables.

Tables are Parquet by path.  The fact is partitioned by ``transaction_date``
and clustered within each date by sending bank, receiving bank and payment
currency.  Writes that replace only some dates use dynamic partition
overwrite, set on the write itself so the session setting is left alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from paylake.functions.schemas import FACT_CLUSTER_COLUMNS, FACT_COLUMNS
from paylake.operators.skew import attach_per_key
from paylake.sources.tables import materialize


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    _publish(df.write, df.sparkSession, path)
    return df.sparkSession.read.parquet(path)


def _publish(writer: DataFrameWriter, spark: SparkSession, path: str) -> None:
    """Write a complete new version, then move it to ``path``.

    A write that fails leaves the table as it was.  Replaced versions stay in
    ``<path>_versions`` until an operator removes them.
    """
    context = spark.sparkContext
    version = f"{path.rstrip('/')}_versions/{uuid.uuid4().hex}"
    writer.parquet(version)
    place, new, old = (context._jvm.org.apache.hadoop.fs.Path(p)
                       for p in (path, version, version + "-replaced"))
    files = place.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(place) and not files.rename(place, old):
        raise OSError(f"cannot move the previous table at {path}")
    if not files.rename(new, place):
        files.rename(old, place)
        raise OSError(f"cannot move the new table to {path}")
    spark.catalog.refreshByPath(path)


def write_fact(df: DataFrame, path: str, replace: str = "all",
               extra_columns: Iterable[str] = (), dealt: bool = False) -> None:
    """Store fact rows partitioned by date and clustered within each date.

    ``replace``: ``"all"`` replaces every date partition, ``"dates"``
    replaces only the dates present in ``df`` and ``"append"`` adds files to
    the dates present in ``df``.  Dates absent from ``df`` are untouched in
    the last two modes.  Rows that are ``dealt`` out by date already stay in
    their partitions.
    """
    cols = FACT_COLUMNS + list(extra_columns)
    order = ["transaction_date", *FACT_CLUSTER_COLUMNS]
    # REBALANCE hashes rows by date and lets adaptive execution split a large
    # date into several files, so a busy day never becomes one huge task.
    rows = df.select(*cols) if dealt else df.select(*cols).hint("rebalance", "transaction_date")
    # Keys are hexadecimal digests, which zstd stores in half the space.
    writer = rows.sortWithinPartitions(*order).write.option("compression", "zstd").partitionBy("transaction_date")
    if replace == "all":
        _publish(writer, df.sparkSession, path)
    elif replace == "dates":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    elif replace == "append":
        writer.mode("append").parquet(path)
    else:
        raise ValueError(f"unknown replace mode {replace!r}")


def write_fact_by_either_bank(df: DataFrame, path: str, files: int | None = None, bits: int = 6) -> None:
    """Store fact rows so that a filter by sending or by receiving bank skips most files.

    Sorting by sender first leaves every receiver in every file.  Here the
    banks are cut into ``2 ** bits`` ranges of their codes, and each date is
    ordered by the interleaved bits of the two ranges, which keeps both sides
    together.  ``files`` is the number of write tasks; adaptive execution
    picks it if not given.  Equal bank pairs are ordered by key, so a busy
    pair spreads over several files.
    """
    sides = [df.where(F.col(bank).isNotNull()).groupBy(F.col(bank).alias("bank"))
             .agg(F.count(F.lit(1)).alias(count), F.lit(0).cast("bigint").alias(other))
             for bank, count, other in (("from_bank", "sent", "received"), ("to_bank", "received", "sent"))]
    banks = (sides[0].unionByName(sides[1]).groupBy("bank")
             .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received")))
    ranges = materialize(banks.repartitionByRange(2 ** bits, "bank")
                         .withColumn("range", F.spark_partition_id()))
    rows = df.select(*FACT_COLUMNS)
    for bank, count, name in (("from_bank", "sent", "_sender"), ("to_bank", "received", "_receiver")):
        side = ranges.select(F.col("bank").alias(bank), count, F.col("range").alias(name))
        rows = attach_per_key(rows, side, [bank], count).drop(count)
    place = F.lit(0)
    for bit in range(bits):
        for name, shift in (("_receiver", bit), ("_sender", bit + 1)):
            own = F.coalesce(name, F.lit(0)).bitwiseAND(1 << bit)
            place = place.bitwiseOR(F.shiftleft(own, shift))
    order = ["transaction_date", "_place", *FACT_CLUSTER_COLUMNS, "transaction_id"]
    placed = rows.withColumn("_place", place)
    dealt = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    _publish(dealt.sortWithinPartitions(*order).select(*FACT_COLUMNS).write.partitionBy("transaction_date"),
             df.sparkSession, path)


def write_dated(df: DataFrame, path: str, replace: str = "all") -> None:
    """Store a report partitioned by ``transaction_date``: all of it, or with
    ``replace="dates"`` only the dates in ``df``."""
    # A report is small for each date, but has a file for each: a fixed number of
    # partitions keeps all cores writing them.
    tasks = df.sparkSession.sparkContext.defaultParallelism
    writer = df.repartition(tasks, "transaction_date").write.partitionBy("transaction_date")
    if replace == "all":
        _publish(writer, df.sparkSession, path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_fact(spark: SparkSession, path: str, extra_columns: Iterable[str] = ()) -> DataFrame:
    """Read a stored fact back in its column order."""
    return spark.read.parquet(path).select(*FACT_COLUMNS, *extra_columns)
