"""Token ids in compact binary files, in document order.

A file row is a segment: whole documents in ascending order, with their ids
in patched frame-of-reference blocks.  Each block subtracts its least id and
packs the rest at the bit width that most ids need.  The few wider ids are
stored apart with their places.  An index of block starts allows reading any
block alone.  Spark writes the segments as Parquet, so writes are atomic and
go wherever Spark can write.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.common import range_offsets, small_batches
from paylake.llm.tokens import encoder

BLOCK = 4096
BIT_VALUES = 2.0 ** np.arange(32)  # sums of them are exact
HEAD = struct.Struct("<IIBH")  # ids, least id, bit width, exceptions
SEGMENT = ("doc_id bigint, _part int, first bigint, doc_ids array<bigint>, "
           "lengths array<bigint>, ids binary")
DOCUMENT = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def pack_block(ids: np.ndarray, percentile: float = 0.95) -> bytes:
    """One block of up to 4096 ids (unsigned 32-bit)."""
    least = int(ids.min())
    rest = ids - np.uint32(least)
    usual = np.partition(rest, int((len(rest) - 1) * percentile))[int((len(rest) - 1) * percentile)]
    width = int(usual).bit_length()
    outliers = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, int)
    bits = np.unpackbits(rest.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1,
                         count=width, bitorder="little") if width else np.empty(0, np.uint8)
    return b"".join((HEAD.pack(len(ids), least, width, len(outliers)),
                     np.packbits(bits, bitorder="little").tobytes(),
                     outliers.astype("<u2").tobytes(), rest[outliers].astype("<u4").tobytes()))


def unpack_block(data: memoryview) -> np.ndarray:
    count, least, width, outliers = HEAD.unpack_from(data)
    at = HEAD.size + (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data[HEAD.size:at], np.uint8), count=count * width,
                         bitorder="little").reshape(count, width)
    rest = (bits.astype(np.float64) @ BIT_VALUES[:width]).astype(np.uint32)
    if outliers:
        places = np.frombuffer(data[at:at + 2 * outliers], "<u2")
        rest[places] = np.frombuffer(data[at + 2 * outliers:at + 6 * outliers], "<u4")
    return rest + np.uint32(least)


def pack(ids: np.ndarray) -> bytes:
    """Number of blocks, the index of their starts and end, then the blocks."""
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)]).astype("<u4")
    return b"".join((struct.pack("<I", len(blocks)), starts.tobytes(), *blocks))


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of blocks ``first`` up to ``last`` (exclusive), by default all."""
    view, blocks = memoryview(data), struct.unpack_from("<I", data)[0]
    starts = np.frombuffer(view[4:8 + 4 * blocks], "<u4") + (8 + 4 * blocks)
    found = [unpack_block(view[starts[i]:starts[i + 1]])
             for i in range(first, blocks if last is None else min(last, blocks))]
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``text`` of all documents, each closed by ``end_id``, into files at ``path``.

    Documents are put in ``doc_id`` order by ranges.  A null text counts as
    empty.  Rows with equal ids are each kept, in any order; null ids come first.
    """
    ending = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = encoder(tokenizer), 0
        for batch in small_batches(batches, "text", 4 << 20):
            coded = [ids + ending for ids in known.encode_all(batch.column("text")).to_pylist()]
            lengths = [len(ids) // 4 for ids in coded]
            names = batch.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_pylist([{
                "doc_id": names[0], "_part": batch.column("_part")[0].as_py(), "first": first,
                "doc_ids": names, "lengths": lengths,
                "ids": pack(np.frombuffer(b"".join(coded), "<u4"))}], SCHEMA)
            first += sum(lengths)
        known.release()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("_part", F.spark_partition_id())
     .mapInArrow(segments, SEGMENT).write.parquet(path))


SCHEMA = pa.schema([("doc_id", pa.int64()), ("_part", pa.int32()), ("first", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("ids", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers."""
    stored = spark.read.schema(SEGMENT).parquet(path)
    held = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda total, n: total + n)
    offsets = range_offsets(stored, {"_before": F.sum(held)})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = unpack(part["ids"]).astype("<u4").tobytes()
                ends = np.cumsum([0, *part["lengths"]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(part["doc_ids"], pa.int64()),
                    pa.array(ends[:-1] + part["_before"] + part["first"], pa.int64()),
                    pa.array(part["lengths"], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    # one small row for each range of documents
    return stored.join(F.broadcast(offsets), "_part").mapInArrow(documents, DOCUMENT)
