"""Keeping the stored payment fact current.

The fact is Parquet partitioned by ``transaction_date``.  Because the
surrogate key contains the event time, a key fixes its row's date, so every
change to the fact is confined to the dates of the incoming rows: only
those partitions are read and only those are written.  Dates that gain or
change nothing keep their files untouched.

Three ways to apply new rows:

* ``admit_after_mark`` / ``incremental_refresh``: add rows strictly later
  than the latest stored event (the high-water mark).  Late and tied rows
  are dropped.  Progress is logged per landing, so a rerun skips finished
  landings and a stopped run resumes without duplicates.
* ``merge_upsert``: replace rows whose key matches an incoming row and add
  the others; nothing is deleted.
* ``full_refresh``: rebuild every date from all input rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions import columns as C
from paylake.functions.schemas import FACT_COLUMNS
from paylake.operators import staging as S
from paylake.sources import sinks
from paylake.sources.tables import has_parquet_data, materialize, try_read_parquet

# Lineage column stored with the fact: the landing or stream batch a row was
# added from (NULL for rows of a full build).  Reads select the sixteen fact
# columns and never show it.
BATCH_COLUMN = "_landing"

# The hashes of up to this many changed keys, some 60 MB, are sent to every task of a merge.
FEW_CHANGES = 1_000_000
# The new values of up to this many changed rows take about as much, and are sent instead.
FEW_ROWS = 200_000

# Dates in more files than this, on average, are put together again if the files are small.
MANY_FILES, SMALL_FILE = 8, 16 << 20

PROGRESS_SCHEMA = T.StructType([
    T.StructField("landing", T.StringType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("latest_event", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])


def high_water_mark(fact: DataFrame) -> DataFrame:
    """One-row DataFrame with the latest ``transaction_ts`` (``_mark``)."""
    return fact.agg(F.max("transaction_ts").alias("_mark"))


def admit_after_mark(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source rows strictly later than the target's latest event.

    The mark is a one-row aggregate joined to the source, so it stays in the
    plan (no driver round trip) and is broadcast whatever the data size.
    With an empty target every source row with a timestamp is admitted.
    """
    mark = F.broadcast(high_water_mark(target))
    return (source.crossJoin(mark)
            .where(F.col("transaction_ts").isNotNull()
                   & (F.col("_mark").isNull() | (F.col("transaction_ts") > F.col("_mark"))))
            .drop("_mark"))


def _dates(df: DataFrame) -> list[_dt.date]:
    """Distinct dates of a DataFrame: a short list (one per day)."""
    return sorted(r[0] for r in df.select("transaction_date").distinct().collect()
                  if r[0] is not None)


def _materialize(df: DataFrame) -> DataFrame:
    """Rows read from partitions that are about to be rewritten are first
    checkpointed to the shared folder."""
    return materialize(df)


# --- merge -----------------------------------------------------------------------

def pick_winners(delta: DataFrame, order: list[str]) -> DataFrame:
    """One incoming row per ``transaction_id``: the greatest by ``order``.

    Exact repeats collapse; among differing rows the latest wins.  A
    partial aggregate, so even a key repeated many times is reduced on the
    map side before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in FACT_COLUMNS if c != "transaction_id"])
    rank = F.struct(*[F.col(c) for c in order])
    return (delta.groupBy("transaction_id")
            .agg(F.max_by(row, rank).alias("_w"))
            .select("transaction_id", "_w.*"))


def changed_state(spark: SparkSession, path: str, sources: list[str]) -> str | None:
    """A digest of the source files if it isn't the one noted beside the table at ``path``.

    Sources count as changed when the paths, sizes or times of their files
    differ, so no data is read to find out.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(sources)
    now = files.agg(F.sha2(F.to_json(F.array_sort(F.collect_list(
        F.struct("path", "length", "modificationTime")))), 256).alias("state")).first()["state"]
    known = try_read_parquet(spark, path.rstrip("/") + "_source")
    same = known is not None and known.first()["state"] == now and try_read_parquet(spark, path) is not None
    return None if same else now


def note_state(spark: SparkSession, path: str, state: str) -> None:
    """Note the state of the sources that the table at ``path`` was built from."""
    sinks.write_table(spark.createDataFrame([(state,)], "state string").coalesce(1), path.rstrip("/") + "_source")


def build_once(spark: SparkSession, fact_path: str, source: str, rows: DataFrame) -> bool:
    """Build the stored fact from ``rows`` if there is none or ``source`` changed since.

    Returns whether the fact was built.  Keys and other derived columns are
    computed after rows are dealt out by date, so they aren't moved.
    """
    state = changed_state(spark, fact_path, [source])
    if state is None:
        return False
    dealt = rows.hint("rebalance", "transaction_date")
    sinks.write_fact(S.fact_rows(dealt), fact_path, replace="all", dealt=True)
    note_state(spark, fact_path, state)
    return True


def merge_upsert(spark: SparkSession, fact_path: str, delta: DataFrame, order: list[str],
                 before_write: Callable[[list[_dt.date]], None] | None = None) -> dict[str, int]:
    """Merge ``delta`` into the stored fact by ``transaction_id``.

    Matching stored rows take the winning incoming values (so a repeated
    stored key keeps its row count), unmatched winners are inserted, and
    nothing is deleted.  Only dates holding a changed or inserted row are
    rewritten; a rerun with the same delta finds no change and writes
    nothing.  ``before_write`` is called with the dates about to be rewritten.
    Returns the number of changed and inserted rows.
    """
    winners = _materialize(pick_winners(delta, order))
    dates = _dates(winners)
    if not dates:
        return {"changed": 0, "inserted": 0}
    target = sinks.read_fact(spark, fact_path).where(F.col("transaction_date").isin(dates))
    digests = [C.row_digest(FACT_COLUMNS, salt).alias(f"_d{salt}") for salt in (0, 1)]
    keys = [C.row_digest(["transaction_id"], salt).alias(f"_k{salt}") for salt in (0, 1)]
    stored = target.select(*keys, F.struct(*digests).alias("_stored"))
    changes = _materialize(
        winners.select("transaction_id", "transaction_date", *keys, F.struct(*digests).alias("_landed"))
        .join(stored, ["_k0", "_k1"], "left").where(~F.col("_landed").eqNullSafe(F.col("_stored")))
        .groupBy("transaction_id", "transaction_date").agg(F.count("_stored").alias("_changed")))
    by_date = changes.groupBy("transaction_date").agg(
        F.sum("_changed").alias("changed"), F.count_if(F.col("_changed") == 0).alias("inserted")).collect()
    changed, inserted = (sum(row[name] for row in by_date) for name in ("changed", "inserted"))
    touched = sorted(row["transaction_date"] for row in by_date if row["transaction_date"] is not None)
    if touched:
        if before_write:
            before_write(touched)
        target = target.where(F.col("transaction_date").isin(touched))
        in_place = changed <= FEW_CHANGES and not _in_pieces(spark, fact_path, touched)
        # The rows are read before the write puts new files in place of theirs.
        sinks.write_fact(_merged(target, winners, changes, in_place, changed <= FEW_ROWS), fact_path, replace="dates", dealt=in_place)
    return {"changed": changed, "inserted": inserted}


def _in_pieces(spark: SparkSession, path: str, dates: list[_dt.date]) -> bool:
    """Whether the table at ``path`` has many small files for each of ``dates`` that it holds.

    Lists files without reading them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    date = F.regexp_extract("path", r"transaction_date=([^/]+)/", 1)
    found = files.agg(F.count("length").alias("count"), F.avg("length").alias("size"),
                      F.count_distinct(F.when(date.isin([str(d) for d in dates]), date)).alias("dates")).first()
    return found["count"] > MANY_FILES * found["dates"] and found["size"] < SMALL_FILE


def _merged(target: DataFrame, winners: DataFrame, changes: DataFrame, in_place: bool, few: bool) -> DataFrame:
    """``target`` with the winners of changed keys in place of their rows, and the new winners.

    With ``in_place``, rows of ``target`` that keep their values are not moved.
    If only a ``few`` change, their new values go to the rows, and ``target`` is read once.
    """
    values = [c for c in FACT_COLUMNS if c != "transaction_id"]
    named = winners.join(changes.select("transaction_id", "_changed"), "transaction_id")
    replaced = named.where("_changed > 0").select("transaction_id", F.struct(*values).alias("_w"))
    hashes = F.broadcast(changes.where("_changed > 0").select(F.xxhash64("transaction_id").alias("_hash")))
    same_hash = F.xxhash64("transaction_id") == F.col("_hash")
    affected = target.join(hashes, same_hash, "left_semi") if in_place and not few else target
    rows = affected.join(F.broadcast(replaced) if few else replaced, "transaction_id", "left").select("transaction_id", *[
        F.when(F.col("_w").isNotNull(), F.col(f"_w.{c}")).otherwise(F.col(c)).alias(c) for c in values])
    inserted = named.where("_changed = 0").select(*FACT_COLUMNS)
    if in_place and few:
        return rows.unionByName(inserted.hint("rebalance", "transaction_date"))
    rows = rows.unionByName(inserted)
    if not in_place:
        return rows
    return target.join(hashes, same_hash, "left_anti").unionByName(rows.hint("rebalance", "transaction_date"))


# --- high-water mark refresh ----------------------------------------------------------

def _progress_path(fact_path: str) -> str:
    return fact_path.rstrip("/") + "_progress"


def full_refresh(spark: SparkSession, fact_path: str, fact_rows: DataFrame) -> None:
    """Replace every date of the stored fact with ``fact_rows`` and restart
    the progress log at the new mark."""
    sinks.write_fact(fact_rows.withColumn(BATCH_COLUMN, F.lit(None).cast("string")),
                     fact_path, replace="all", extra_columns=[BATCH_COLUMN])
    _restart_progress(spark, fact_path)


def _restart_progress(spark: SparkSession, fact_path: str) -> None:
    mark = high_water_mark(spark.read.parquet(fact_path)).first()["_mark"]
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(None, None, mark, now)], PROGRESS_SCHEMA)
     .coalesce(1).write.mode("overwrite").parquet(_progress_path(fact_path)))


def _progress(spark: SparkSession, fact_path: str) -> DataFrame:
    log = try_read_parquet(spark, _progress_path(fact_path))
    if log is None:
        _restart_progress(spark, fact_path)
        log = spark.read.parquet(_progress_path(fact_path))
    return log


def earlier_events(latest: DataFrame) -> DataFrame:
    """Per landing date, the latest event of all earlier dates (``_before``).

    ``latest`` has ``ingestion_date`` and ``latest_event``, any number of rows
    a date; a NULL date comes before all others.
    """
    earlier = Window.orderBy("ingestion_date").rowsBetween(Window.unboundedPreceding, -1)
    return (latest.groupBy("ingestion_date").agg(F.max("latest_event").alias("latest_event"))
            .select("ingestion_date", F.max("latest_event").over(earlier).alias("_before")))


def incremental_refresh(spark: SparkSession, fact_path: str, build_rows: DataFrame,
                        landed_rows: DataFrame) -> DataFrame:
    """Keep the stored fact current from landed rows.

    ``build_rows`` are fact rows for a first (full) build, used only when the
    stored fact is absent or empty.  ``landed_rows`` are fact rows with an
    ``ingestion_date`` and, where a date's landings may arrive apart, an
    ``object_path``.  Rows are admitted when strictly later than every event of
    earlier landing dates and of the full build.  Landings already applied are
    skipped, so one that arrives later on the same date still adds its rows,
    and a stopped run resumes without repeating any.
    """
    if not has_parquet_data(spark, fact_path):
        full_refresh(spark, fact_path, build_rows)
    log = _progress(spark, fact_path)
    parts = ["ingestion_date", *(c for c in ("object_path",) if c in landed_rows.columns)]
    # Parsed once: the steps below read this copy.
    landed = _materialize(landed_rows.where(F.col("ingestion_date").isNotNull())
                          .withColumn(BATCH_COLUMN, F.concat_ws("/", *parts)))
    landings = landed.groupBy(F.col(BATCH_COLUMN).alias("landing"), "ingestion_date").agg(
        F.max("transaction_ts").alias("latest_event"))
    fresh = landings.join(log.select("landing"), "landing", "left_anti").collect()
    if fresh:
        names = [row["landing"] for row in fresh]
        limits = earlier_events(log.select("ingestion_date", "latest_event").unionByName(
            landings.select("ingestion_date", "latest_event")))
        admitted = (landed.where(F.col(BATCH_COLUMN).isin(names))
                    .join(F.broadcast(limits), "ingestion_date")  # one row a landing date
                    .where(F.col("_before").isNull() & F.col("transaction_ts").isNotNull()
                           | (F.col("transaction_ts") > F.col("_before"))))
        append_once(spark, fact_path, admitted, names)
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        (spark.createDataFrame([(*row, now) for row in fresh], PROGRESS_SCHEMA)
         .coalesce(1).write.mode("append").parquet(_progress_path(fact_path)))
    return sinks.read_fact(spark, fact_path)


def append_once(spark: SparkSession, fact_path: str, rows: DataFrame,
                lineage: list) -> None:
    """Append fact rows tagged in ``BATCH_COLUMN`` with values of ``lineage``,
    exactly once.

    If an earlier, interrupted attempt already stored rows with those
    lineage values, the dates involved are rewritten as their other rows
    plus ``rows`` instead of appended to, so a replay never duplicates.
    """
    rows = _materialize(rows.select(*FACT_COLUMNS, BATCH_COLUMN))
    touched = _dates(rows)
    if not touched:
        return
    stored = try_read_parquet(spark, fact_path)
    if stored is None:
        sinks.write_fact(rows, fact_path, replace="append", extra_columns=[BATCH_COLUMN])
        return
    stored = stored.where(F.col("transaction_date").isin(touched))
    mine = F.col(BATCH_COLUMN).isin(lineage)
    if not stored.where(mine).limit(1).take(1):
        sinks.write_fact(rows, fact_path, replace="append", extra_columns=[BATCH_COLUMN])
        return
    others = stored.where(F.col(BATCH_COLUMN).isNull() | ~mine)
    rewritten = others.select(*FACT_COLUMNS, BATCH_COLUMN).unionByName(rows)
    sinks.write_fact(_materialize(rewritten), fact_path, replace="dates",
                     extra_columns=[BATCH_COLUMN])
