"""Contiguous shards of nearly equal byte size.

Rows are put in key order by ranges.  Each range's total size is summed, the
totals of the ranges before it give every row its global byte position, and
the shards are cut where that position passes equal targets.  No task sees
more than its own range, and only one row per range is summed centrally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.common import range_offsets, staged


def shard_by_size(rows: DataFrame, size: str, keys: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the
    shard, from 0), both ascending in the order of ``keys``.

    A row belongs to the shard that holds its middle byte, so a shard misses
    its target by at most half of one row at either end.  A null size counts
    as 0.  Repeated rows each get a slot of their own.  With fewer rows than
    shards, some shards stay empty.  Columns named ``shard`` or ``slot`` are
    replaced.
    """
    ordered = (rows.withColumn("_size", F.coalesce(F.col(size), F.lit(0)).cast("long"))
               .repartitionByRange(*keys).sortWithinPartitions(*keys)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    placed = staged(ordered, "shards")
    offsets = range_offsets(placed, {"_bytes": F.sum("_size"), "_rows": F.count(F.lit(1))})
    total = placed.agg(F.greatest(F.sum("_size"), F.lit(1)).alias("_total"))
    before = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    middle = (F.col("_bytes") + F.coalesce(F.sum("_size").over(before), F.lit(0))
              + F.floor(F.col("_size") / 2))
    # decimal arithmetic: position times shards may pass 2^63 on very large inputs
    cut = F.floor(middle.cast("decimal(25,0)") * shards / F.col("_total")).cast("int")
    cuts = (placed.join(offsets, "_part").crossJoin(F.broadcast(total))
            .withColumn("shard", F.least(cut, F.lit(shards - 1)))
            .withColumn("_index", F.col("_rows") + F.col("_row")))
    firsts = cuts.groupBy("shard").agg(F.min("_index").alias("_first"))
    return (cuts.join(F.broadcast(firsts), "shard")  # a row for each shard
            .withColumn("slot", F.col("_index") - F.col("_first"))
            .drop("_size", "_part", "_row", "_bytes", "_rows", "_total", "_index", "_first"))
