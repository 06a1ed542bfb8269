"""Structured Streaming jobs over raw payments and CSV landings.

Each job reads its input as a file stream and handles every micro-batch in
``foreachBatch``.  Progress is durable in two places: the stream checkpoint
(which input files are done) and small per-batch tables in the job folder.
Every batch writes its output under its own batch id with dynamic partition
overwrite, or through an exactly-once append, so a batch replayed after a
stop produces the same stored result instead of a duplicate.

A micro-batch may carry several landing dates.  Handlers treat the dates
of a batch in ascending order exactly as if each had come alone, so the
result does not depend on how files were grouped into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions import columns as C
from paylake.functions.schemas import FACT_COLUMNS, RAW_WITH_DATE_SCHEMA
from paylake.operators import cycles as Y
from paylake.operators import quality as Q
from paylake.operators import staging as S
from paylake.plans import incremental as I
from paylake.sources import landing as L
from paylake.sources.tables import materialize, try_read_parquet

def file_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table location read as a stream of files.

    The file source watches a folder; a single-file table is watched
    through a pattern that matches only that file.
    """
    target = path.rstrip("/")
    if target.endswith(".parquet") and not target.endswith("]"):
        target = target[:-1] + "[" + target[-1] + "]"
    return spark.readStream.schema(schema).parquet(target)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        available_now: bool = True, interval: str = "1 minute") -> None:
    """Run ``handler`` on each micro-batch with a durable checkpoint.

    ``available_now`` processes what has landed and stops (a scheduled
    run); otherwise the query keeps running on a processing-time trigger.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()


# --- shared per-batch state -------------------------------------------------------------

def date_thresholds(spark: SparkSession, rows: DataFrame, ts: str, progress: str,
                    batch_id: int) -> DataFrame:
    """Per landing date of a batch: the latest event time of all earlier landing
    dates, in this batch and in those before it.

    Rows of one landing date are never measured against each other, however
    many batches they arrive in.
    """
    latest = _latest_events(rows, ts)
    log = try_read_parquet(spark, progress)
    if log is not None:
        latest = latest.unionByName(log.where(F.col("batch") < batch_id).drop("batch"))
    return I.earlier_events(latest)


def _latest_events(rows: DataFrame, ts: str) -> DataFrame:
    return rows.groupBy("ingestion_date").agg(F.max(ts).alias("latest_event"))


def _batch_write(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    stored = try_read_parquet(spark, path)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.drop("batch")


# --- fact maintained from a stream of raw rows ------------------------------------------

def fact_refresh_handler(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """Admit rows strictly later than every staged row of earlier dates and
    append them to the fact, partitioned by transaction date."""
    fact_path, progress = root + "/fact_transactions", root + "/progress"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = S.fact_from_raw(batch, ("ingestion_date",))
        limits = F.broadcast(date_thresholds(spark, rows, "transaction_ts", progress, batch_id))
        admitted = (rows.join(limits, "ingestion_date")
                    .where(F.col("_before").isNull() | (F.col("transaction_ts") > F.col("_before")))
                    .select(*FACT_COLUMNS, F.lit(f"batch {batch_id}").alias(I.BATCH_COLUMN)))
        I.append_once(spark, fact_path, admitted, [f"batch {batch_id}"])
        _batch_write(_latest_events(rows, "transaction_ts"), progress, batch_id)

    return handle


# --- hourly volume with an allowance for late events ------------------------------------

LATE_ALLOWANCE = "24 hours"


def hourly_volume_handler(spark: SparkSession, root: str,
                          allowance: str = LATE_ALLOWANCE) -> Callable[[DataFrame, int], None]:
    """Count rows no older than ``allowance`` before the latest event of
    earlier dates; add them to hourly totals kept per batch."""
    increments, progress = root + "/increments", root + "/progress"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("timestamp").isNotNull())
        limits = F.broadcast(date_thresholds(spark, rows, "timestamp", progress, batch_id))
        counted = (rows.join(limits, "ingestion_date")
                   .where(F.col("_before").isNull()
                          | (F.col("timestamp") >= F.col("_before") - F.expr(f"INTERVAL {allowance}"))))
        hourly = (counted.groupBy(C.utc_date("timestamp").alias("transaction_date"),
                                  C.utc_hour("timestamp").alias("transaction_hour"))
                  .agg(F.count(F.lit(1)).alias("transaction_count"),
                       C.sum_skip_nan("amount_paid").alias("total_amount")))
        _batch_write(hourly, increments, batch_id)
        _batch_write(_latest_events(rows, "timestamp"), progress, batch_id)

    return handle


def hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current hourly totals: the sum of every batch's increments."""
    inc = _read_batches(spark, root + "/increments",
                        "transaction_date date, transaction_hour bigint, "
                        "transaction_count bigint, total_amount double")
    return (inc.groupBy("transaction_date", "transaction_hour")
            .agg(F.sum("transaction_count").cast("long").alias("transaction_count"),
                 F.sum("total_amount").alias("total_amount")))


# --- quality per landing date -------------------------------------------------------------

def quality_monitor_handler(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """The seven gating checks on each landing date of the batch."""
    results = root + "/results"

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = Q.evaluate_checks_by(batch, Q.GATE_CHECKS, "ingestion_date")
        _batch_write(checked, results, batch_id)

    return handle


def quality_results(spark: SparkSession, root: str) -> DataFrame:
    """One row per landing date and check, whatever number of batches the date came in."""
    parts = _read_batches(spark, root + "/results",
                          "ingestion_date date, expectation string, column_name string, "
                          "element_count bigint, unexpected_count bigint, success boolean")
    return parts.groupBy("ingestion_date", "expectation", "column_name").agg(
        F.sum("element_count").alias("element_count"),
        F.sum("unexpected_count").alias("unexpected_count"), F.bool_and("success").alias("success"))


# --- alerts on flagged payments -----------------------------------------------------------

ALERT_SCHEMA = ("transaction_id string, first_ingestion_date date, transaction_ts timestamp, "
                "from_account string, to_account string, amount_paid double, "
                "from_bank string, to_bank string")


def flagged_alerts_handler(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """One alert per flagged key, at the first landing date carrying it;
    keys alerted by earlier batches are never alerted again."""
    alerts = root + "/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = S.fact_from_raw(batch, ("ingestion_date",)).where(F.col("is_laundering") == 1)
        first = (flagged.groupBy("transaction_id")
                 .agg(F.min(F.struct("ingestion_date", "from_bank", "to_bank", "transaction_ts",
                                     "from_account", "to_account", "amount_paid")).alias("_r"))
                 .select("transaction_id", F.col("_r.ingestion_date").alias("first_ingestion_date"),
                         "_r.transaction_ts", "_r.from_account", "_r.to_account",
                         "_r.amount_paid", "_r.from_bank", "_r.to_bank"))
        stored = try_read_parquet(spark, alerts)
        if stored is not None:
            earlier = stored.where(F.col("batch") < batch_id).select("transaction_id")
            first = first.join(earlier, "transaction_id", "left_anti")
        _batch_write(first, alerts, batch_id)

    return handle


def alert_list(spark: SparkSession, root: str) -> DataFrame:
    return _read_batches(spark, root + "/alerts", ALERT_SCHEMA)


# --- alerts on money that returns to its sender ---------------------------------------------

CYCLE_ALERTS = ("transaction_id string, alert_date date, cycle_length bigint, transaction_ts timestamp, "
                "from_account string, to_account string, amount_paid double")
CYCLE_HOURS = 168


def cycle_alerts_handler(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """One alert per payment that closes a cycle of 2 to 7 payments within a week.

    Payments are kept as they landed.  Each batch searches those close enough in
    time to its own payments.
    """
    alerts, payments = root + "/alerts", root + "/payments"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = S.fact_from_raw(batch, ("ingestion_date",)).where("from_account != to_account")
        _batch_write(rows.select("transaction_id", "transaction_ts", "from_account", "to_account", "amount_paid",
                                 F.col("ingestion_date").alias("landed")), payments, batch_id)
        known = spark.read.parquet(payments).where(F.col("batch") <= batch_id)
        found = Y.closing_payments(known.where(F.col("batch") == batch_id), known, hours=CYCLE_HOURS)
        stored = try_read_parquet(spark, alerts)
        if stored is not None:
            found = found.join(stored.where(F.col("batch") < batch_id).select("transaction_id"),
                               "transaction_id", "left_anti")
        alert = ["transaction_id", "alert_date", "cycle_length", "transaction_ts", "from_account", "to_account"]
        _batch_write(known.join(materialize(found), "transaction_id").groupBy(*alert)
                     .agg(F.min("amount_paid").alias("amount_paid")), alerts, batch_id)

    return handle


def cycle_alerts(spark: SparkSession, root: str) -> DataFrame:
    names = [field.split()[0] for field in CYCLE_ALERTS.split(", ")]
    return _read_batches(spark, root + "/alerts", CYCLE_ALERTS).select(*names)


# --- landing ingestion --------------------------------------------------------------------

LANDING_STATE = "delivery_id bigint, ingestion_date date, object_path string, landed_at timestamp"


def landing_ingest_handler(spark: SparkSession, root: str,
                           lines: DataFrame) -> Callable[[DataFrame, int], None]:
    """Parse each new landing, append its good records to raw (partitioned
    by ingestion date) and quarantine the bad ones; a landing that reruns an
    earlier object on the same date withdraws that object's rows."""
    raw_path, bad_path, state = root + "/raw", root + "/quarantine", root + "/landings"

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.select("delivery_id", "ingestion_date", "object_path", "landed_at")
        known = try_read_parquet(spark, state)
        earlier = (known.where(F.col("batch") < batch_id).drop("batch") if known is not None
                   else spark.createDataFrame([], LANDING_STATE))
        keys = arrivals.select("ingestion_date", "object_path").distinct()
        contenders = earlier.join(keys, ["ingestion_date", "object_path"], "left_semi") \
            .unionByName(arrivals)
        winners = L.kept_landings(contenders.withColumn("codec", F.lit(None).cast("string"))) \
            .drop("codec")
        winners = materialize(winners)
        new_ids = winners.join(arrivals.select("delivery_id"), "delivery_id", "left_semi")
        dates = [r[0] for r in arrivals.select("ingestion_date").distinct().collect()]
        parsed = L.parsed_landings(new_ids.withColumn("codec", F.lit("none")),
                                   lines.join(new_ids.select("delivery_id"), "delivery_id", "left_semi"))
        withdrawn = contenders.select("delivery_id").join(winners.select("delivery_id"),
                                                          "delivery_id", "left_anti")
        for path, part in ((raw_path, L.good_records(parsed, ("delivery_id",))),
                           (bad_path, L.bad_records(parsed).join(
                               new_ids.select("delivery_id", "ingestion_date"), "delivery_id"))):
            current = try_read_parquet(spark, path)
            if current is not None:
                kept = (current.where(F.col("ingestion_date").isin(dates))
                        .join(withdrawn, "delivery_id", "left_anti")
                        .join(arrivals.select("delivery_id"), "delivery_id", "left_anti"))
                part = kept.unionByName(part.select(*kept.columns))
            part = materialize(part)
            (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ingestion_date").parquet(path))
        _batch_write(winners, state, batch_id)

    return handle


def ingested_raw(spark: SparkSession, root: str) -> DataFrame:
    """Current raw rows of the landing stream: rows of landings still kept.

    Replaced landings are withdrawn when their date is rewritten; reading
    through the kept-landing state also hides a replaced landing whose
    successor brought no good record (so its date got no new rows).
    """
    state = try_read_parquet(spark, root + "/landings")
    raw = try_read_parquet(spark, root + "/raw")
    if raw is None or state is None:
        empty = T.StructType(RAW_WITH_DATE_SCHEMA.fields + [T.StructField("delivery_id", T.LongType())])
        return spark.createDataFrame([], empty)
    latest = L.kept_landings(state.drop("batch").withColumn("codec", F.lit(None).cast("string")))
    return raw.join(latest.select("delivery_id"), "delivery_id", "left_semi")
