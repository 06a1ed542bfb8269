"""Whitening embeddings: uncorrelated components of unit variance.

Vectors are put on an integer grid, where many are identical.  Each distinct
vector is kept once with its number of copies.  The covariance is a sum of
matrix products of centred blocks, one partial sum a task, in which a vector
weighs one or as much as it has copies.  Each distinct vector is whitened once
and joined back to its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.llm.common import staged
from paylake.llm.vectors import blocks, common_length, matrix, on_grid, vector_column
from paylake.operators.skew import join_per_key

#: Components with a smaller share of the largest eigenvalue are rounding noise.
LEAST_SHARE = 1e-10


@dataclass(frozen=True)
class Whitening:
    """Whitened rows and the figures that hold for all of them.

    ``rows`` has the id column, ``deviation`` (squared distance from the mean
    times the squared total weight, exact; null beyond 64 bits) and ``whitened``.
    ``explained`` is each component's share of the variance, and
    ``identity_error`` the largest difference between the covariance of the
    whitened vectors and the identity.
    """
    rows: DataFrame
    weight: int
    explained: list[float]
    identity_error: float


def _column_sums(vectors: DataFrame, column: str, length: int, kind: str) -> np.ndarray:
    """The total weight, then the weighted sum of each entry."""
    whole = kind == "bigint"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(length + 1, np.int64 if whole else np.float64)
        for batch in blocks(batches, length):
            weights = batch.column("weight").to_numpy()
            totals[0] += weights.sum()
            totals[1:] += weights @ matrix(batch.column(column), length)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length + 1)), pa.array(totals)],
                                         ["place", "total"])

    sums = (vectors.select("weight", column).mapInArrow(add, f"place bigint, total {kind}")
            .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect())
    return np.array([r["total"] for r in sums] or [0] * (length + 1))


def _covariance(vectors: DataFrame, column: str, length: int, sums: np.ndarray) -> np.ndarray:
    """Weighted covariance; every vector is centred before it is multiplied."""
    rows, columns = np.triu_indices(length)
    weight = sums[0]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, length))
        for batch in blocks(batches, length):
            centred = (weight * matrix(batch.column(column), length) - sums[1:]) / weight
            total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(total[rows, columns])],
                                         ["cell", "total"])

    cells = (vectors.select("weight", column).mapInArrow(multiply, "cell bigint, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect())
    result = np.zeros((length, length))
    result[rows, columns] = result[columns, rows] = np.array([r["total"] for r in cells]) / weight
    return result


def _deviations(offsets: np.ndarray) -> list[int | None]:
    """Exact sums of squares of the rows, null where they exceed 64 bits."""
    if float(np.abs(offsets).max(initial=0)) ** 2 * offsets.shape[1] < 2 ** 62:
        return (offsets ** 2).sum(axis=1).tolist()
    exact = [sum(v * v for v in row) for row in offsets.tolist()]
    return [total if total < 2 ** 63 else None for total in exact]


def whiten(embeddings: DataFrame, *, id_column: str = "vec_id", column: str = "embedding",
           components: int = 16, steps: int = 64, shift: int = 1_000_000,
           copies_weigh: bool = False) -> Whitening:
    """Project vectors on up to ``components`` principal directions, scaled to unit variance.

    An entry c becomes the integer floor(``steps`` * c) + ``shift``.  Identical
    integer vectors count once in the fit, or with ``copies_weigh`` as often as
    they occur.  Vectors of the most frequent length take part.  Rows are left out if
    their vector is null, has another length, or holds an entry that is null,
    not finite or beyond the grid.  Repeated rows and null ids each keep their row.
    Directions without variance are left out, so equal vectors have none.
    The covariance, the square of the length, is held on the driver.
    """
    length = max(1, common_length(embeddings, column))
    id_type = embeddings.schema[id_column].dataType

    def gridded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, length):
            kept, x = on_grid(batch, column, length, steps)
            x += shift
            keys = [hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in x]
            yield pa.RecordBatch.from_arrays([kept.column(id_column), pa.array(keys, pa.binary()),
                                              vector_column(x)], [id_column, "key", "x"])

    schema = T.StructType([T.StructField(id_column, id_type), T.StructField("key", T.BinaryType()),
                           T.StructField("x", T.ArrayType(T.LongType()))])
    vectors = staged(embeddings.select(id_column, column).where(F.size(column) == length)
                     .mapInArrow(gridded, schema), "grid-vectors")
    distinct = staged(vectors.groupBy("key").agg(F.first("x").alias("x"), F.count("*").alias("copies"))
                      .withColumn("weight", F.col("copies") if copies_weigh else F.lit(1).cast("bigint")),
                      "distinct-vectors")
    sums = _column_sums(distinct, "x", length, "bigint")
    weight = int(sums[0])
    if not weight:
        empty = vectors.select(id_column, F.lit(0).cast("bigint").alias("deviation"),
                               F.array().cast("array<double>").alias("whitened"))
        return Whitening(empty, 0, [], 0.0)
    covariance = _covariance(distinct, "x", length, sums)
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(0.0, LEAST_SHARE * values.max())]
    directions = directions[:, order]
    heads = np.abs(directions).argmax(axis=0)
    scaled = directions * np.sign(directions[heads, np.arange(len(order))]) / np.sqrt(values[order])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, length):
            offsets = weight * matrix(batch.column("x"), length) - sums[1:]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("copies"), batch.column("weight"),
                 pa.array(_deviations(offsets), pa.int64()), vector_column(offsets / weight @ scaled)],
                ["key", "copies", "weight", "deviation", "whitened"])

    whitened = staged(distinct.mapInArrow(
        project, "key binary, copies bigint, weight bigint, deviation bigint, whitened array<double>"),
        "whitened")
    error = 0.0
    if len(order):
        check = _covariance(whitened, "whitened", len(order),
                            _column_sums(whitened, "whitened", len(order), "double"))
        error = float(np.abs(check - np.eye(len(order))).max())
    rows = join_per_key(vectors.select(id_column, "key"), whitened, "key", "copies")
    return Whitening(rows.select(id_column, "deviation", "whitened"), weight,
                     (values[order] / np.trace(covariance)).tolist(), error)
