"""Reversible removal of lines that many documents share.

An exact table counts the documents that hold each line.  Adding documents
raises the counts and removing them lowers them again, so every state can be
undone.  Lines that reach the limit enter a cuckoo filter, and leave it when
they fall below, as such filters allow deletion.  The filter is cut into shards
by the line's digest, and each shard is kept up by one task.

A filter also claims a few lines that it doesn't hold.  The exact table knows
every line, so these few are listed.  Filter and list together are then exact
for all documents counted, and one pass over the texts drops the lines.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.llm.common import join_stored, small_batches, staged
from paylake.operators.skew import join_per_key

SPACE = b" \t\n\v\f\r"
#: Slots in a shard of the filter: buckets of four 16-bit fingerprints, 64 KB in all.
BUCKETS, SLOTS = 1 << 13, 4
#: Lines in a shard on average, at most; well below its slots.
SHARD_LINES = 20_000
LEAST_SHARDS = 16
KICKS = 500


@dataclass(frozen=True)
class LineIndex:
    """``counts`` holds ``key`` and ``documents``; ``filters`` a row a shard, with ``slots``."""
    counts: DataFrame
    filters: DataFrame
    shards: int
    least: int
    least_chars: int


def line_keys(text: bytes, least_chars: int) -> list[bytes | None]:
    """A digest of each line without outer white space, A to Z lower-cased; null for short ones."""
    found = []
    for line in text.split(b"\n"):
        line = line.strip(SPACE).lower()  # of bytes, so ASCII letters only
        short = len(line) < least_chars or least_chars > 1 and len(line.decode()) < least_chars
        found.append(None if short else hashlib.blake2b(line, digest_size=16).digest())
    return found


def _places(keys: list[bytes], shards: int) -> tuple[np.ndarray, ...]:
    """Shard, both buckets and the fingerprint (never 0) of each key."""
    first, rest = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2).astype(np.int64).T
    marks = np.maximum(1, rest & 0xFFFF)
    one = first & (BUCKETS - 1)
    return (rest >> 16 & 0xFFFFFFFF) % shards, one, one ^ _step(marks), marks


def _step(mark):
    """The difference between the two buckets of a fingerprint."""
    return mark * 0x5BD1E995 >> 7 & (BUCKETS - 1)


def _insert(table: list[list[int]], one: int, other: int, mark: int) -> None:
    for bucket in (one, other):
        if 0 in table[bucket]:
            table[bucket][table[bucket].index(0)] = mark
            return
    bucket = other
    for kick in range(KICKS):  # move another fingerprint to its other bucket
        slot = (kick + mark) % SLOTS
        mark, table[bucket][slot] = table[bucket][slot], mark
        bucket ^= _step(mark)
        if 0 in table[bucket]:
            table[bucket][table[bucket].index(0)] = mark
            return
    raise RuntimeError("a shard of the line filter is full")


def changed_filter(slots: bytes | None, keys: list[bytes], moves: list[int], shards: int) -> bytes:
    """A shard after inserting the keys that move in (1) and deleting those that move out (-1)."""
    table = (np.frombuffer(slots, "<u2") if slots else np.zeros(BUCKETS * SLOTS, int)).reshape(-1, SLOTS).tolist()
    if keys:
        places = list(zip(moves, *(part.tolist() for part in _places(keys, shards)[1:])))
        for _, one, other, mark in (p for p in places if p[0] < 0):
            bucket = table[one] if mark in table[one] else table[other]
            bucket[bucket.index(mark)] = 0
        for _, one, other, mark in (p for p in places if p[0] > 0):
            _insert(table, one, other, mark)
    return np.array(table, "<u2").tobytes()


def empty_index(spark: SparkSession, least: int = 10, least_chars: int = 1) -> LineIndex:
    """An index without documents, for lines found in ``least`` or more of them."""
    return LineIndex(spark.createDataFrame([], "key binary, documents bigint"),
                     spark.createDataFrame([], "shard int, slots binary"), LEAST_SHARDS, least, least_chars)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with the lines of ``docs`` counted; every row is one document."""
    return _changed(index, docs, 1)


def remove_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index as if ``docs`` had never been added; raises if some were not."""
    return _changed(index, docs, -1)


def _changed(index: LineIndex, docs: DataFrame, by: int) -> LineIndex:
    least_chars = index.least_chars

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = Counter()
            for text in _bytes(batch):
                found.update(set(line_keys(text, least_chars)))
            found.pop(None, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                ["key", "documents"])

    lines = docs.select("text").mapInArrow(count, "key binary, documents bigint")
    limit, before, change = index.least, F.sum("before"), F.sum("change")
    counts = staged(
        index.counts.select("key", F.col("documents").alias("before"), F.lit(0).cast("bigint").alias("change"))
        .union(lines.select("key", F.lit(0).cast("bigint"), F.col("documents") * by))
        .groupBy("key").agg((before + change).alias("documents"),
                            ((before + change >= limit).cast("int") - (before >= limit).cast("int")).alias("move")),
        "line-counts")
    facts = counts.agg(F.count_if(F.col("documents") >= limit).alias("lines"), F.min("documents").alias("least")).first()
    if (facts["least"] or 0) < 0:
        raise ValueError("documents to remove were not all added before")
    shards = max(LEAST_SHARDS, 1 << (-(-facts["lines"] // SHARD_LINES) - 1).bit_length())
    if shards == index.shards:
        filters = index.filters
        moves = counts.where("move != 0").select("key", "move")
    else:
        filters = index.filters.limit(0)
        moves = counts.where(F.col("documents") >= limit).select("key", F.lit(1).alias("move"))
    return replace(index, counts=counts.where("documents > 0").select("key", "documents"), shards=shards,
                   filters=staged(_moved(filters, moves, shards), "line-filters"))


def _moved(filters: DataFrame, moves: DataFrame, shards: int) -> DataFrame:
    """``filters`` after lines moved in or out, one shard at a time."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            found = _places(keys, shards)[0] if keys else np.empty(0)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), batch.column("key"),
                                              batch.column("move")], ["shard", "key", "move"])

    def change(group: pa.Table) -> pa.Table:
        old = [s for s in group.column("slots").to_pylist() if s is not None]
        lines = group.filter(group.column("key").is_valid())
        slots = changed_filter(old[0] if old else None, lines.column("key").to_pylist(),
                               lines.column("move").to_pylist(), shards)
        return pa.table({"shard": group.column("shard").slice(0, 1), "slots": pa.array([slots], pa.binary())})

    placed = moves.mapInArrow(place, "shard int, key binary, move int")
    return (placed.withColumn("slots", F.lit(None).cast("binary"))
            .unionByName(filters, allowMissingColumns=True)
            .groupBy("shard").applyInArrow(change, "shard int, slots binary"))


def _bytes(batch: pa.RecordBatch) -> list[bytes]:
    """The texts of a batch in UTF-8, null as the empty text."""
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


@dataclass(frozen=True)
class Membership:
    """Which counted lines are to be dropped: those in the filter, but for ``claimed``."""
    table: np.ndarray
    shards: int
    claimed: frozenset[bytes]

    def holds(self, keys: list[bytes]) -> np.ndarray:
        """Which keys the filter claims."""
        if not keys:
            return np.zeros(0, bool)
        shard, one, other, marks = _places(keys, self.shards)
        start = shard * BUCKETS
        return ((self.table[start + one] == marks[:, None]) | (self.table[start + other] == marks[:, None])).any(axis=1)

    def frequent(self, keys: list[bytes]) -> set[bytes]:
        return {key for key, held in zip(keys, self.holds(keys)) if held and key not in self.claimed}


def _membership(index: LineIndex) -> Membership:
    table = np.zeros((index.shards, BUCKETS * SLOTS), "<u2")
    for row in index.filters.toLocalIterator():
        table[row["shard"]] = np.frombuffer(row["slots"], "<u2")
    found = Membership(table.reshape(-1, SLOTS), index.shards, frozenset())
    shared = index.counts.sparkSession.sparkContext.broadcast(found)

    def claimed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.holds(batch.column("key").to_pylist())))

    rare = index.counts.where(F.col("documents") < index.least).select("key")
    keys = frozenset(bytes(r["key"]) for r in rare.mapInArrow(claimed, "key binary").toLocalIterator())
    shared.destroy()
    return replace(found, claimed=keys)


def drop_frequent_lines(docs: DataFrame, index: LineIndex, *, filter_bytes: int = 64 << 20) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` of every row, without the lines that are frequent.

    ``docs`` must have been added to the index.  All copies of a frequent line
    go, and the other lines stay as they are, joined by line breaks.
    ``n_lines`` counts the lines before.  A null text counts as empty, which is
    one empty line.  Repeated rows and null ids each keep their row.

    A filter of up to ``filter_bytes`` goes to every worker; about one in ten
    thousand rare lines is listed beside it.  Beyond that size the
    lines of all documents are joined with the exact table instead, with the
    same result.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("text", T.StringType()),
                           T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    least_chars = index.least_chars
    if index.shards * BUCKETS * SLOTS * 2 <= filter_bytes:
        shared = docs.sparkSession.sparkContext.broadcast(_membership(index))

        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                lines = [line_keys(text, least_chars) for text in _bytes(batch)]
                frequent = shared.value.frequent(list({key for keys in lines for key in keys if key}))
                yield _without(batch, lines, lambda row: frequent)

        return docs.select("doc_id", "text").mapInArrow(drop, schema)

    keyed = staged(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "keyed")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [(row, key) for row, text in zip(batch.column("row").to_pylist(), _bytes(batch))
                     for key in set(line_keys(text, least_chars)) if key]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.binary())], ["row", "key"])

    frequent = index.counts.where(F.col("documents") >= index.least)
    found = staged(join_per_key(keyed.select("row", "text").mapInArrow(listed, "row bigint, key binary"),
                                frequent, "key", "documents")
                   .groupBy("row").agg(F.collect_list("key").alias("keys")), "frequent-lines")

    def drop_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            keys = [set(k or ()) for k in batch.column("keys").to_pylist()]
            yield _without(batch, [line_keys(text, least_chars) for text in _bytes(batch)], keys.__getitem__)

    return (join_stored(keyed, found, ["row"], "left").select("doc_id", "text", "keys")
            .mapInArrow(drop_listed, schema))


def _without(batch: pa.RecordBatch, lines: list[list[bytes | None]],
             frequent: Callable[[int], set[bytes]]) -> pa.RecordBatch:
    """The rows of a batch without the lines whose key is in ``frequent(row)``."""
    kept, dropped = [], []
    for row, (text, keys) in enumerate(zip(_bytes(batch), lines)):
        gone = frequent(row)
        left = [line for line, key in zip(text.split(b"\n"), keys) if key not in gone]
        kept.append(b"\n".join(left))
        dropped.append(len(keys) - len(left))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()),
         pa.array([len(keys) for keys in lines], pa.int64()), pa.array(dropped, pa.int64())],
        ["doc_id", "text", "n_lines", "n_dropped"])
