"""Joins that stay balanced when a few keys hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.sources.tables import materialize


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str,
                 share: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``per_key``, which has one row per ``key``.

    Adaptive execution cannot split a join with an aggregate of the same key,
    so a busy key would land in one task.  ``count`` holds each key's rows.
    Keys with more than one ``share``-th of all rows, fewer than ``share`` of
    them whatever the data, are broadcast and their rows stay where they are.
    All other keys are shuffled as usual.
    """
    total = F.broadcast(per_key.agg(F.sum(count).alias("_all")))
    sized = per_key.crossJoin(total).withColumn("_busy", F.col(count) * share > F.col("_all"))
    busy = sized.where("_busy").drop("_all", "_busy")
    others = sized.where(~F.col("_busy")).drop("_all", "_busy")
    spread = rows.join(F.broadcast(busy), key)
    shuffled = rows.join(F.broadcast(busy.select(key)), key, "left_anti").join(others, key)
    return spread.unionByName(shuffled)


def attach_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], count: str,
                   share: int = 1000, few: int = 500_000) -> DataFrame:
    """Left join of ``rows`` with ``per_key``, which has one row per combination of ``keys``.

    ``per_key`` is stored first, so what it is computed from is read once.
    Up to ``few`` keys are all broadcast, and ``rows`` stay where they are.
    Beyond that, the busy keys, told by ``count`` as in :func:`join_per_key`, are broadcast.
    Their rows, and rows with a null key, match nothing else: they pass the
    join with the other keys spread by their own hash.  ``rows`` are read once.
    """
    per_key = materialize(per_key)
    values = [name for name in per_key.columns if name not in keys]
    total, number = per_key.agg(F.sum(count), F.count(F.lit(1))).first()
    if number <= few:
        return rows.join(F.broadcast(per_key), keys, "left").select(*rows.columns, *values)
    is_busy = F.col(count) * share > total
    busy = per_key.where(is_busy).select(*keys, F.struct(*values).alias("_busy"))
    others = per_key.where(~is_busy).select(*keys, F.xxhash64(*keys).alias("_at"),
                                            F.struct(*values).alias("_other"))
    settled = F.col("_busy").isNotNull()
    for key in keys:
        settled = settled | F.col(key).isNull()
    found = (rows.join(F.broadcast(busy), keys, "left")
             .withColumn("_at", F.when(settled, F.xxhash64(*rows.columns)).otherwise(F.xxhash64(*keys)))
             .join(others, [*keys, "_at"], "left"))
    return found.select(*rows.columns, *[F.coalesce(f"_busy.{name}", f"_other.{name}").alias(name)
                                         for name in values])
