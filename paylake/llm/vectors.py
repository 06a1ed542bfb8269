"""Embedding vectors on an integer grid, as matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Grid values are smaller than this, so squared distances of vectors with up to
#: 64 entries fit 64 bits.  With 64 steps a unit, entries up to 2 million do.
LARGEST = 1 << 27
BLOCK_VALUES = 1 << 18


def common_length(rows: DataFrame, column: str) -> int:
    """The most frequent vector length (the greater of equally frequent ones), 0 without vectors."""
    most = (rows.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length")).count()
            .orderBy(F.desc("count"), F.desc("length")).first())
    return most["length"] if most else 0


def blocks(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their vectors of ``length`` make matrices of a bounded size."""
    step = max(1, BLOCK_VALUES // max(1, length))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def matrix(column: pa.ListArray, length: int) -> np.ndarray:
    """Vectors that all have ``length`` entries as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def vector_column(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of vectors."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).ravel()))


def on_grid(batch: pa.RecordBatch, column: str, length: int, steps: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Rows with a usable vector, and floor(``steps`` * entry) of their vectors.

    Left out are null vectors, those of another length, those with a null, NaN
    or infinite entry, and those with an entry beyond the grid.
    """
    fits = pc.fill_null(pc.equal(pc.list_value_length(batch.column(column)), length), False)
    batch = batch.filter(fits)
    entries = pc.fill_null(batch.column(column).flatten().cast(pa.float64()), np.nan)
    found = np.floor(entries.to_numpy(zero_copy_only=False).reshape(-1, length) * steps)
    usable = (np.abs(found) < LARGEST).all(axis=1)  # false for NaN
    return batch.filter(pa.array(usable)), found[usable].astype(np.int64)
