"""Clustering vectors around centroids, with few exact comparisons.

The distances of a vector to some pivots are computed once.  Together with the
distances between the pivots they fix a simplex, whose apex has one coordinate
a pivot.  The plain distance of two apexes is a lower bound of the distance of
their vectors, and with the last coordinate mirrored it is an upper bound.
Centroids whose lower bound exceeds another's upper bound are ruled out, and
only the others are compared exactly, in integers.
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

from paylake.llm.common import literal_rows, staged
from paylake.llm.vectors import blocks, matrix, on_grid, vector_column

#: Share of squared lengths by which bounds may be off through rounding.
SLACK = 1e-6


def squared_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact squared distances between all rows of two integer matrices."""
    return np.stack([((one - row) ** 2).sum(axis=1) for row in other], axis=1)


@dataclass(frozen=True)
class Simplex:
    """Pivots and the triangular matrix of their coordinates, the first at the origin."""
    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, pivots: int) -> Simplex:
        """Pick up to ``pivots`` of some vectors, each as far as possible from the flat
        through those before it, until all others lie in or near that flat."""
        chosen = [0]
        while True:
            simplex = cls._through(vectors[chosen])
            heights = simplex.apexes(vectors)[:, -1]
            furthest = int(heights.argmax())
            reach = np.sqrt(squared_distances(vectors, vectors[:1]).max())
            if len(chosen) == pivots or heights[furthest] <= 0.01 * reach or furthest in chosen:
                return simplex
            chosen.append(furthest)

    @classmethod
    def _through(cls, pivots: np.ndarray) -> Simplex:
        squares = squared_distances(pivots, pivots).astype(float)
        products = (squares[1:, :1] + squares[:1, 1:] - squares[1:, 1:]) / 2
        return cls(pivots, np.linalg.cholesky(products))

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Apex coordinates of vectors from their distances to the pivots."""
        squares = squared_distances(vectors, self.pivots).astype(float)
        sides = (self.corners ** 2).sum(axis=1)
        flat = (squares[:, :1] + sides - squares[:, 1:]) / 2 @ np.linalg.inv(self.corners).T
        height = np.sqrt(np.maximum(0, squares[:, 0] - (flat ** 2).sum(axis=1)))
        return np.column_stack((flat, height))


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (the first of equally near ones), its exact
    squared distance, and how many pairs were compared exactly."""
    flat = sum((apexes[:, at, None] - centroid_apexes[:, at]) ** 2 for at in range(apexes.shape[1] - 1))
    low = flat + (apexes[:, -1:] - centroid_apexes[:, -1]) ** 2
    high = flat + (apexes[:, -1:] + centroid_apexes[:, -1]) ** 2
    slack = SLACK * (1 + (apexes ** 2).sum(axis=1) + (centroid_apexes ** 2).sum(axis=1).max())
    rows, columns = np.nonzero(low <= (high.min(axis=1) + slack)[:, None])
    found = np.full(low.shape, np.iinfo(np.int64).max)
    found[rows, columns] = ((vectors[rows] - centroids[columns]) ** 2).sum(axis=1)
    best = found.argmin(axis=1)
    return best, found[np.arange(len(best)), best], len(rows)


def cluster(embeddings: DataFrame, *, clusters: int = 16, rounds: int = 3, length: int = 64,
            steps: int = 64, seed: int = 1, pivots: int = 8, id_column: str = "vec_id",
            column: str = "embedding") -> DataFrame:
    """``cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    Entries become the integers floor(``steps`` * entry).  The first centroids
    are the vectors whose ids have the least hash of seed and id.  In each
    round all vectors go to their nearest centroid, the lower number on ties,
    and each centroid moves to the floor of its vectors' mean; one without
    vectors stays.  ``distance`` is squared, and its sum over the cluster and
    over all rows is the inertia (null beyond 64 bits).

    Rows are left out if their vector is null, has another ``length``, or holds
    an entry that is null, not finite or beyond the grid.  Repeated rows each
    count.  Rows without an id are clustered but never start a centroid.  With
    fewer vectors than ``clusters`` there are fewer centroids.
    """
    id_field = T.StructField(id_column, embeddings.schema[id_column].dataType)

    def gridded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, length):
            kept, x = on_grid(batch, column, length, steps)
            yield pa.RecordBatch.from_arrays([kept.column(id_column), vector_column(x)], [id_column, "x"])

    arrays = [T.StructField("x", T.ArrayType(T.LongType())), T.StructField("apex", T.ArrayType(T.DoubleType()))]
    points = embeddings.select(id_column, column).mapInArrow(gridded, T.StructType([id_field, arrays[0]]))
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col(id_column).cast("string")), 256)
    starts = [r["x"] for r in points.where(F.col(id_column).isNotNull()).orderBy(order, "x").limit(clusters).collect()]
    centroids = np.array(starts or [[0] * length], np.int64)
    simplex = Simplex.of(centroids, pivots)

    def with_apex(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, length):
            apexes = simplex.apexes(matrix(batch.column("x"), length))
            yield pa.RecordBatch.from_arrays([*batch.columns, vector_column(apexes)], [id_column, "x", "apex"])

    points = staged(points.mapInArrow(with_apex, T.StructType([id_field, *arrays])), "apexes")
    for _ in range(rounds):
        centroids = _moved(points, simplex, centroids)
    width, centres = simplex.apexes(centroids).shape[1], simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, length * len(centroids)):
            best, distances, _ = nearest(matrix(batch.column("x"), length), matrix(batch.column("apex"), width),
                                         centroids, centres)
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(best.astype(np.int32)),
                                              pa.array(distances)], [id_column, "cluster", "distance"])

    placed = staged(points.mapInArrow(assign, T.StructType([
        id_field, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])), "clusters")
    digests = [{"cluster": at, "centroid_sha256": hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()}
               for at, row in enumerate(centroids.tolist())]
    sums = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = placed.agg(F.try_sum("distance").alias("inertia"))
    facts = (literal_rows(placed.sparkSession, digests, "cluster int, centroid_sha256 string")
             .join(sums, "cluster").crossJoin(total))
    return placed.join(F.broadcast(facts), "cluster").select(  # a row for each cluster
        id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(points: DataFrame, simplex: Simplex, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: exact sums from each task, added up for each cluster."""
    count, length = centroids.shape
    centres = simplex.apexes(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, length + 1), np.int64)
        for batch in blocks(batches, length * count):
            x = matrix(batch.column("x"), length)
            best, _, _ = nearest(x, matrix(batch.column("apex"), centres.shape[1]), centroids, centres)
            for at in np.unique(best):
                members = x[best == at]
                totals[at] += np.append(members.sum(axis=0), len(members))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())],
                                         ["place", "total"])

    totals = np.zeros(count * (length + 1), np.int64)
    for row in (points.select("x", "apex").mapInArrow(add, "place bigint, total bigint")
                .groupBy("place").agg(F.sum("total").alias("total")).collect()):
        totals[row["place"]] = row["total"]
    totals = totals.reshape(count, length + 1)
    members = totals[:, -1:]
    return np.where(members > 0, totals[:, :-1] // np.maximum(1, members), centroids)
