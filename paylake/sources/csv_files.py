"""Reading CSV deliveries as files: single files, or the whole landing zone.

Spark's CSV source reads by position into eleven text columns: the header
row is skipped and its names are ignored, a quoted field may hold commas,
doubled quotes and line breaks, and empty fields are NULL.  Rows with too
few or too many fields come back marked in ``_corrupt_record``.  The
landing rules are applied on top: fields past the eleventh are dropped, a
row with fewer than eleven fields is bad, and a non-empty field that does
not read as its type is bad.  Gzip files are read by their ``.gz`` suffix.

Multi-line CSV cannot be split inside a file, so each file is one task.
Landings store a large object as several files for this reason, each with the
header, so one object is read in parallel too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions.schemas import RAW_COLUMNS
from paylake.sources import landing as L

CORRUPT = "_corrupt_record"

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
                           + [T.StructField(CORRUPT, T.StringType())])


def read_csv_files(spark: SparkSession, paths: str | list[str],
                   base_path: str | None = None) -> DataFrame:
    """Parse CSV files into the typed raw columns.

    Adds ``source_file``, ``field_count``, ``reason`` ('short_row',
    'bad_value' or NULL for a good record), ``bad_column`` and
    ``record_text`` (the record as read, re-rendered as CSV when Spark did
    not keep its text).  Partition folders under ``base_path`` (such as
    ``ingestion_date=``) become columns.
    """
    reader = (spark.read.schema(TEXT_SCHEMA)
              .option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    text = reader.csv(paths).withColumn("source_file", F.col("_metadata.file_path"))
    extra = [c for c in text.columns if c not in RAW_COLUMNS and c != CORRUPT]
    typed, bad_col = [], F.lit(None).cast("string")
    for name in reversed(RAW_COLUMNS):
        value, readable = L.typed_field(F.col(name), name)
        typed.append(value.alias(name))
        bad_col = F.when(~readable, F.lit(name)).otherwise(bad_col)
    typed.reverse()
    rendered = F.to_csv(F.struct(*RAW_COLUMNS), {"quote": '"', "escape": '"'})
    count = F.when(F.col(CORRUPT).isNull(), F.lit(len(RAW_COLUMNS)).cast("long")) \
        .otherwise(L.field_count(F.col(CORRUPT)))
    return (text.select(*extra, *typed, count.alias("field_count"), bad_col.alias("_bad"),
                        F.coalesce(F.col(CORRUPT), rendered).alias("record_text"))
            .withColumn("reason", L.reason_of(F.col("field_count"), F.col("_bad")))
            .withColumn("bad_column", F.when(F.col("reason") == "bad_value", F.col("_bad")))
            .drop("_bad"))


def scan_all_landings(spark: SparkSession, lake: str, first_date: str | None = None,
                      last_date: str | None = None) -> DataFrame:
    """Every landed object of the lake through one wildcard, all repeats kept,
    with ``ingestion_date`` from the folder.  An optional date range prunes
    whole landing folders before any file is opened."""
    rows = read_csv_files(spark, f"{lake.rstrip('/')}/ingestion_date=*/object=*/", base_path=lake)
    if first_date is not None:
        rows = rows.where(F.col("ingestion_date") >= F.lit(first_date).cast("date"))
    if last_date is not None:
        rows = rows.where(F.col("ingestion_date") <= F.lit(last_date).cast("date"))
    return rows
