"""Packing documents into training sequences of a fixed number of tokens.

Only how many pieces there are of each length matters for a good packing, so
the plan is made from that histogram, whose size the capacity bounds.  Longest
pieces come first.  The gap each leaves is looked up among the lengths and
the sums of two and three lengths still available.  A combination that fills
it exactly is used as often as its lengths last.  Where none does, the longest
piece that fits goes in and the smaller gap is looked up again.  Each piece
then finds its place in the plan from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.common import small_batches, staged, with_row_index
from paylake.llm.tokens import encoder

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class _Lengths:
    """Available lengths as bit sets, in which sums of lengths are looked up."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts, self.capacity = Counter(), capacity
        self.up = self.down = 0  # bit n, and bit capacity - n, for each length n
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, by: int) -> None:
        had, self.counts[length] = self.counts[length], self.counts[length] + by
        if bool(had) != bool(self.counts[length]):
            self.up ^= 1 << length
            self.down ^= 1 << (self.capacity - length)

    def longest(self, limit: int) -> int:
        """The longest available length up to ``limit``, or 0."""
        return max(0, (self.up & ((2 << max(0, limit)) - 1)).bit_length() - 1)

    def pair(self, total: int) -> tuple[int, ...]:
        """Two lengths of this sum, the longer one as long as possible."""
        both = self.up & (self.down >> (self.capacity - total))
        if total % 2 == 0 and self.counts[total // 2] == 1:
            both &= ~(1 << total // 2)
        first = both.bit_length() - 1
        return (first, total - first) if both else ()

    def filling(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths that add up to ``gap``."""
        if self.up >> gap & 1:
            return (gap,)
        if found := self.pair(gap):
            return found
        first = self.longest(gap - 2)
        while 3 * first >= gap and first:
            self.change(first, -1)
            found = self.pair(gap - first)
            self.change(first, 1)
            if found:
                return (first, *found)
            first = self.longest(first - 1)
        return ()


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, copies a sequence, first sequence, offset), by length and rank."""
    left, used, sequence, plan = _Lengths(counts, capacity), Counter(), 0, []
    while longest := left.longest(capacity):
        held, gap, found = Counter(), capacity, (longest,)
        while found:
            held.update(found)
            gap -= sum(found)
            for length in found:
                left.change(length, -1)
            found = gap and (left.filling(gap) or tuple(n for n in [left.longest(gap)] if n))
        for length, copies in held.items():
            left.change(length, copies)
        times, offset = min(left.counts[n] // k for n, k in held.items()), 0
        for length, copies in held.items():
            plan.append((length, used[length], copies, sequence, offset))
            used[length] += copies * times
            offset += copies * length
            left.change(length, -copies * times)
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def encoded_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as token counts: only those over ``capacity`` are cut, into full pieces
    and a last one.  Each document is closed by ``end_id``; a null text counts as empty."""
    ending = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, step = encoder(tokenizer), 4 * capacity
        for batch in small_batches(batches, "text", 4 << 20):
            rows, coded = [], known.encode_all(batch.column("text")).to_pylist()
            for name, ids in zip(batch.column("doc_id").to_pylist(), coded):
                ids += ending
                rows += [(name, at // step, at // 4, len(part := ids[at:at + step]) // 4,
                          zlib.crc32(part)) for at in range(0, len(ids), step)]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
        known.release()

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, places in sequences of ``capacity``.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).  Every row
    gets a place of its own, repeated rows too.
    """
    pieces = staged(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)
    before = np.zeros(capacity + 2, np.int64)
    for length, count in counts.items():
        before[length + 1] = count
    before = np.cumsum(before)
    starts = before[plan[:, 0]] + plan[:, 1]  # places in the order of length, ascending

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("row_index").to_numpy()
            row = np.searchsorted(starts, at, "right") - 1
            length, _, copies, sequence, offset = plan[row].T
            nth = at - starts[row]
            yield (batch.drop_columns(["row_index"])
                   .append_column("sequence_id", pa.array(sequence + nth // copies))
                   .append_column("offset", pa.array(offset + nth % copies * length)))

    ordered = with_row_index(pieces, ["length", "doc_id", "piece"])
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"),
                                 "offset": F.lit(0).cast("bigint")}).schema
    return ordered.select(*pieces.columns, "row_index").mapInArrow(place, schema)
