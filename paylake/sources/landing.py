"""CSV landings: storing delivered objects and turning their text into rows.

A delivery is a CSV object landed under its UTC ingestion date.  The
manifest (``deliveries``) says where and when each object landed; its text
arrives as one row per physical line (``delivery_lines``).  A rerun of the
same object on the same date replaces the earlier landing.

Records are rebuilt from lines with Spark operators only.  A record may
span lines when a quoted field holds a line break; a line continues the
previous record exactly when the number of quote characters before it in
the object is odd.  That running parity is a prefix sum, computed in two
levels so that no task ever holds a whole object: per block of lines, then
across the (few) blocks of an object.  Lines are shuffled once, by object
and block; single-line records, nearly all of them, are then emitted as
they are, and only the lines of multi-line records are grouped again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.schemas import RAW_COLUMNS, RAW_TYPES

# Lines per block of the two-level prefix scan.
BLOCK_LINES = 1 << 16
# Landed objects with more lines are stored as several files.
FILE_LINES = 1_000_000
# Between the path of an object and the number of a further file of it.
PIECE_MARK = "#"

TIMESTAMP_FORMATS = [
    (r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$", "yyyy/MM/dd HH:mm"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
]
# Plain or scientific decimal, or NaN.
DECIMAL_PATTERN = r"^([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN)$"
INTEGER_PATTERN = r"^[+-]?\d+$"


class EmptyLandingError(ValueError):
    """A landing without any line cannot be stored."""


def kept_landings(deliveries: DataFrame) -> DataFrame:
    """One landing per (ingestion_date, object_path): the latest landed_at,
    then the larger delivery_id.  A same-day rerun replaces the object."""
    w = Window.partitionBy("ingestion_date", "object_path").orderBy(
        F.desc("landed_at"), F.desc("delivery_id"))
    return (deliveries.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


def kept_lines(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of kept landings with their landing's date and metadata.

    The manifest side is one row per landing, far smaller than the lines.
    """
    keep = kept_landings(deliveries).select(
        "delivery_id", "ingestion_date", "object_path", "codec", "landed_at")
    return lines.join(keep, "delivery_id")


def landing_summary(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Per kept landing: line count and uncompressed byte count."""
    keep = kept_landings(deliveries)
    sizes = (lines.groupBy("delivery_id")
             .agg(F.count(F.lit(1)).alias("line_count"),
                  F.sum(F.octet_length("line") + 1).cast("long").alias("byte_count")))
    return (keep.join(sizes, "delivery_id", "left")
            .select("ingestion_date", "object_path", "delivery_id", "codec",
                    F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                    F.coalesce("byte_count", F.lit(0)).cast("long").alias("byte_count")))


def land_deliveries(deliveries: DataFrame, lines: DataFrame, lake: str,
                    file_lines: int = FILE_LINES) -> DataFrame:
    """Store each kept object's lines under ``ingestion_date=YYYY-MM-DD``.

    An object becomes the file in ``<lake>/ingestion_date=<date>/object=<object
    path>/``, its lines in order, gzip-compressed (a ``.gz`` file) when its
    codec is gzip.  One with more than ``file_lines`` lines is cut between
    records into several files, so many tasks write and read it.  The further
    ones lie in ``object=<object path>#00001/`` and so on, in order, and repeat
    the header, so each is a CSV file of its own.

    Rewriting a date replaces only the objects written again.  Where one now has
    fewer files than before, the files left over keep a header alone.
    Raises, writing nothing, when a kept landing has no lines.  Returns the
    summary of kept landings.
    """
    keep = kept_landings(deliveries).select("delivery_id")
    empty = (keep.join(lines.select("delivery_id").distinct(), "delivery_id", "left_anti")
             .limit(20).collect())
    if empty:
        raise EmptyLandingError(
            "landings without lines: " + ", ".join(str(r[0]) for r in empty))
    text = _in_files(kept_lines(deliveries, lines), landing_summary(deliveries, lines), lake, file_lines)
    gzipped = F.coalesce(F.col("codec") == "gzip", F.lit(False))
    for wanted, compression in ((True, "gzip"), (False, "none")):
        part = text.where(gzipped == F.lit(wanted))
        (part.repartition("ingestion_date", "object")
         .sortWithinPartitions("ingestion_date", "object", "line_no")
         .select("ingestion_date", "object", "line")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", compression)
         .partitionBy("ingestion_date", "object").text(lake))
    return landing_summary(deliveries, lines)


def _in_files(text: DataFrame, summary: DataFrame, lake: str, file_lines: int) -> DataFrame:
    """Kept lines with the ``object`` folder of their file, headers repeated for further files."""
    columns = [*text.columns, "piece"]
    large = summary.where(F.col("line_count") > file_lines).select("delivery_id")
    stored, any_large = _stored_pieces(text, lake), bool(large.limit(1).take(1))
    if stored is None and not any_large:
        return text.withColumn("object", F.col("object_path"))
    placed = text.withColumn("piece", F.lit(0).cast("bigint"))
    if any_large:
        cut = (lines_with_record(text.join(large, "delivery_id", "left_semi"))
               .withColumn("piece", F.floor(F.col("record_no") / file_lines)))
        placed = placed.join(large, "delivery_id", "left_anti").unionByName(cut.select(*columns))
    pieces = placed.select("ingestion_date", "object_path", "piece").where("piece > 0").distinct()
    if stored is not None:
        pieces = pieces.union(stored).distinct()
    # A header may itself span lines: those of the first record.
    first = text.where(F.col("line_no") < BLOCK_LINES)
    headers = lines_with_record(first).where("record_no = 0").select(*text.columns)
    before_all = F.col("line_no") - (1 << 40)
    repeated = headers.join(pieces, ["ingestion_date", "object_path"]).withColumn("line_no", before_all)
    name = F.when(F.col("piece") == 0, F.col("object_path")).otherwise(
        F.concat("object_path", F.lit(PIECE_MARK), F.lpad(F.col("piece").cast("string"), 5, "0")))
    return placed.unionByName(repeated.select(*columns)).withColumn("object", name)


def _stored_pieces(text: DataFrame, lake: str) -> DataFrame | None:
    """``ingestion_date, object_path, piece`` of further files in the lake; lists files without reading them."""
    try:
        files = text.sparkSession.read.format("binaryFile").load(f"{lake.rstrip('/')}/ingestion_date=*/object=*%23*/")
    except AnalysisException:
        return None
    folder = F.regexp_extract("path", r"ingestion_date=([^/]+)/object=([^/]+)/", 1).cast("date")
    name = F.url_decode(F.replace(F.regexp_extract("path", r"ingestion_date=([^/]+)/object=([^/]+)/", 2),
                                  F.lit("+"), F.lit("%2B")))
    return files.select(folder.alias("ingestion_date"), F.regexp_extract(name, r"^(.*)#\d+$", 1).alias("object_path"),
                        F.regexp_extract(name, r"#(\d+)$", 1).cast("bigint").alias("piece"))


# --- records -------------------------------------------------------------------

def _quotes(line: Column) -> Column:
    return (F.length(line) - F.length(F.regexp_replace(line, '"', ""))).cast("long")


def lines_with_record(lines: DataFrame, key: str = "delivery_id") -> DataFrame:
    """``lines`` with ``record_no``, the number of the line where their record starts."""
    single, multi = _by_record(lines, key)
    columns = [*lines.columns, "record_no"]
    return single.select(*columns).unionByName(multi.select(*columns))


def assemble_records(lines: DataFrame, key: str = "delivery_id") -> DataFrame:
    """Group physical lines into CSV records.

    Input columns: ``key``, ``line_no``, ``line`` plus any per-object
    columns.  Output: one row per record with ``line_no`` of its first line,
    ``line_count`` and ``record_text`` (its lines joined by line breaks).
    """
    extra = [c for c in lines.columns if c not in (key, "line_no", "line")]
    single, multi = _by_record(lines, key)
    singles = single.select(key, *extra, "line_no", F.lit(1).cast("long").alias("line_count"),
                            F.col("line").alias("record_text"))
    multis = (multi.groupBy(key, F.col("record_no").alias("_first"))
              .agg(*[F.first(c).alias(c) for c in extra],
                   F.count(F.lit(1)).alias("line_count"),
                   F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
              .select(key, *extra, F.col("_first").alias("line_no"), F.col("line_count").cast("long"),
                      F.concat_ws("\n", F.col("_lines.line")).alias("record_text")))
    return singles.unionByName(multis)


def _by_record(lines: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Lines that are a record each, and those of longer records, with ``record_no``."""
    base = (lines.withColumn("_q", _quotes(F.col("line")) % 2)
            .withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES)))
    # Level 1: quote parity and first record start of every block.
    in_block = Window.partitionBy(key, "_block").orderBy("line_no")
    before_in_block = in_block.rowsBetween(Window.unboundedPreceding, -1)
    base = base.withColumn("_qb", F.coalesce(F.sum("_q").over(before_in_block), F.lit(0)))
    blocks = base.groupBy(key, "_block").agg(F.sum("_q").alias("_bq"))
    # Level 2: parity carried into each block from the blocks before it.
    across = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carry", F.coalesce(F.sum("_bq").over(across), F.lit(0)))
    marked = (base.join(blocks.select(key, "_block", "_carry"), [key, "_block"])
              .withColumn("_open_before", ((F.col("_carry") + F.col("_qb")) % 2) == 1)
              .withColumn("_open_after", ((F.col("_carry") + F.col("_qb") + F.col("_q")) % 2) == 1))
    single = marked.where(~F.col("_open_before") & ~F.col("_open_after")).withColumn("record_no", F.col("line_no"))
    multi = marked.where(F.col("_open_before") | F.col("_open_after"))
    # Multi-line records: each line belongs to the latest start at or before
    # it.  A running max over the multi-line rows only (rare), again in two
    # levels so an unclosed quote cannot pull an object into one task.
    starts = multi.withColumn("_start", F.when(~F.col("_open_before"), F.col("line_no")))
    mb = Window.partitionBy(key, "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    starts = starts.withColumn("_start_in_block", F.max("_start").over(mb))
    last_start = starts.groupBy(key, "_block").agg(F.max("_start").alias("_bs"))
    prior = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    last_start = last_start.withColumn("_prior_start", F.max("_bs").over(prior))
    owned = (starts.join(last_start.select(key, "_block", "_prior_start"), [key, "_block"])
             .withColumn("record_no", F.coalesce("_start_in_block", "_prior_start")))
    return single, owned


def field_count(text: Column) -> Column:
    """Number of comma-separated fields of a CSV record's text."""
    # Quoted sections (with doubled quotes inside) hold no separators.
    unquoted = F.regexp_replace(text, r'"[^"]*+(?:""[^"]*+)*+"?', "")
    return F.size(F.split(unquoted, ",", -1)).cast("long")


_CSV_OPTIONS = {"mode": "PERMISSIVE", "quote": '"', "escape": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "nullValue": "", "emptyValue": ""}
_STRING_SCHEMA = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)


def typed_field(field: Column, name: str) -> tuple[Column, Column]:
    """(typed value, readable flag) for one raw field given as text."""
    kind = RAW_TYPES[name].typeName()
    present = field.isNotNull() & (field != "")
    if kind == "timestamp":
        value = F.when(present, F.coalesce(*[
            F.when(field.rlike(pattern), F.try_to_timestamp(field, F.lit(fmt)))
            for pattern, fmt in TIMESTAMP_FORMATS]))
    elif kind == "double":
        value = F.when(present & field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    elif kind == "long":
        value = F.when(present & field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))
    else:
        value = F.when(present, field)
    readable = ~present | value.isNotNull()
    return value, readable


def parse_records(records: DataFrame) -> DataFrame:
    """Parse record text by position into the typed raw columns.

    Adds ``field_count``, ``reason`` ('short_row', 'bad_value' or NULL for a
    good record) and ``bad_column`` (first unreadable column by position).
    Fields past the eleventh are dropped; an empty field is NULL; text is
    kept exactly, spaces included.
    """
    # The fields come out of a generator, so the record is parsed once: a
    # field reference like from_csv(...).x would be rewritten by the
    # optimizer into its own single-field parse, once per reference.
    fields = F.from_csv("record_text", _STRING_SCHEMA, _CSV_OPTIONS)
    parsed = records.select(*records.columns,
                            F.inline(F.array(fields.alias("_f"))).alias(*[f"_f_{c}" for c in RAW_COLUMNS]))
    typed, bad_col = [], F.lit(None).cast("string")
    for name in reversed(RAW_COLUMNS):
        value, readable = typed_field(F.col(f"_f_{name}"), name)
        typed.append(value.alias(name))
        bad_col = F.when(~readable, F.lit(name)).otherwise(bad_col)
    typed.reverse()
    count = field_count(F.col("record_text"))
    return (parsed.select(*records.columns, *typed, count.alias("field_count"),
                          bad_col.alias("_bad"))
            .withColumn("reason", reason_of(F.col("field_count"), F.col("_bad")))
            .withColumn("bad_column", F.when(F.col("reason") == "bad_value", F.col("_bad")))
            .drop("_bad"))


def reason_of(field_count: Column, bad_column: Column) -> Column:
    return (F.when(field_count < len(RAW_COLUMNS), F.lit("short_row"))
            .when(bad_column.isNotNull(), F.lit("bad_value")))


def parsed_landings(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Every record of the kept landings, parsed, with its landing metadata.

    The header (the record starting at line 0 of each object) is skipped.
    """
    kept = kept_lines(deliveries, lines).select(
        "delivery_id", "ingestion_date", "landed_at", "line_no", "line")
    records = assemble_records(kept).where(F.col("line_no") != 0)
    return parse_records(records)


def good_records(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Loadable records as raw rows with their ingestion_date (and any of
    ``delivery_id``, ``landed_at``, ``line_no`` named in ``keep``)."""
    return (parsed.where(F.col("reason").isNull())
            .select(*RAW_COLUMNS, "ingestion_date", *keep))


def with_object_path(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``rows`` with the path of their landed object in place of ``delivery_id``."""
    paths = kept_landings(deliveries).select("delivery_id", "object_path")
    return rows.join(paths, "delivery_id").drop("delivery_id")


def bad_records(parsed: DataFrame) -> DataFrame:
    """Records that cannot load, with where they are and why."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("delivery_id", "line_no", "field_count", "reason", "bad_column",
                    "record_text"))


def quarantine_summary(deliveries: DataFrame, bad: DataFrame) -> DataFrame:
    """Per kept landing, reason and first bad column: how many records could
    not load, their and the first and last line where
    one starts, so a sender can find and fix them."""
    keep = kept_landings(deliveries).select("delivery_id", "ingestion_date", "object_path")
    return (bad.groupBy("delivery_id", "reason", "bad_column")
            .agg(F.count(F.lit(1)).alias("bad_records"),
                 F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no"))
            .join(keep, "delivery_id")
            .select("ingestion_date", "object_path", "delivery_id", "reason", "bad_column",
                    "bad_records", "first_line_no", "last_line_no"))
