"""Exact centroid clustering of vectors, with most comparisons ruled out by an N-simplex projection.

A few pivots span a simplex. The distances from a vector to the pivots fix the vector's place as one more
corner (apex) above that simplex, and for two apexes the distance between the vectors lies between two
bounds: the apexes' Euclidean distance, and the same with one apex mirrored below the simplex. A vector's
apex never changes, so it is computed once and stored with it. In every round a centroid whose lower bound
exceeds the smallest upper bound cannot be nearest; the others are compared exactly, in whole numbers.

The bounds are as tight as the pivots' span is close to the vectors' own. Vectors that fill all 64 dimensions
evenly need most of them as pivots: 24 pivots then rule out a twentieth of the centroids, 56 two thirds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near_duplicates import stored

#: Components of this size or more would not leave room for squared distances in 64 bits.
LARGEST = 2.0**19
#: Share of a squared distance that rounding in the apex coordinates can never reach.
SLACK = 1e-6


class Simplex:
    """The base that ``pivots`` span: whole-number points, of which those that depend on others are left out."""

    def __init__(self, pivots: np.ndarray):
        self.pivots, base = pivots[:1], np.zeros((0, pivots.shape[1]))
        for pivot in pivots[1:]:
            if len(base) == pivots.shape[1]:
                break
            edges = np.vstack([base, (pivot - pivots[0])[None].astype(float)])
            heights = np.abs(np.linalg.qr(edges.T, mode="r").diagonal())
            if heights[-1] > 0.1 * np.sqrt((edges[-1] ** 2).sum()) > 0:
                self.pivots, base = np.vstack([self.pivots, pivot]), edges
        self.lengths = (base**2).sum(1)
        self.corners = np.linalg.cholesky(base @ base.T) if len(base) else base @ base.T

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Apex coordinates of every vector; the last one is its height above the base."""
        squares = np.stack([squared_distances(vectors, p) for p in self.pivots], 1).astype(float)
        if not len(self.lengths):
            return np.sqrt(squares)
        foot = np.linalg.solve(self.corners, ((squares[:, :1] + self.lengths - squares[:, 1:]) / 2).T).T
        height = np.sqrt(np.maximum(squares[:, 0] - (foot**2).sum(1), 0))
        return np.column_stack([foot, height])


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(1)


def possible_centroids(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For every vector (row) whether each centroid (column) can be nearest, by their apexes' bounds."""
    foot = (apexes[:, None, :-1] - centroids[None, :, :-1]) ** 2
    foot, mine, theirs = foot.sum(2), apexes[:, None, -1], centroids[None, :, -1]
    lower, upper = foot + (mine - theirs) ** 2, foot + (mine + theirs) ** 2
    size = (apexes**2).sum(1)[:, None] + (centroids**2).sum(1)[None]
    return lower - SLACK * size <= (upper + SLACK * size).min(1)[:, None]


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and the squared distance to it."""
    possible = possible_centroids(apexes, simplex.apexes(centroids))
    best, where = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int32)
    for number in np.flatnonzero(possible.any(0)):
        rows = np.flatnonzero(possible[:, number])
        found = squared_distances(vectors[rows], centroids[number])
        closer = found < best[rows]
        best[rows[closer]], where[rows[closer]] = found[closer], number
    return where, best


def matrix(column: pa.Array) -> np.ndarray:
    """The rows of a list column whose lists are equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, size: int, scale: int) -> DataFrame:
    """``(id, whole)`` of the usable vectors, components scaled and rounded down to whole numbers."""
    given = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("given"))
    usable = F.forall("given", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    whole = F.transform("given", lambda x: F.floor(x * scale).cast("long"))
    return given.where((F.size("given") == size) & usable).select("id", whole.alias("whole"))


def with_apexes(points: DataFrame, simplex: Simplex) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(matrix(batch.column("whole")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apexes), pa.list_(pa.float64()))], ["id", "whole", "apex"])

    return points.mapInArrow(run, f"id {points.schema['id'].dataType.simpleString()}, whole array<bigint>, apex array<double>")


def cluster_sums(points: DataFrame, centroids: np.ndarray, simplex: Simplex) -> dict[int, tuple[int, list[int]]]:
    """Size and componentwise sum of every cluster that has vectors. Each task adds up its own share first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("whole"))
                where, _ = nearest(vectors, matrix(batch.column("apex")), centroids, simplex)
                np.add.at(totals, where, vectors)
                counts += np.bincount(where, minlength=len(centroids))
        used = np.flatnonzero(counts)
        for cluster in used:
            n = centroids.shape[1]
            columns = [np.full(n, cluster, np.int32), np.arange(n, dtype=np.int32), totals[cluster], np.full(n, counts[cluster])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "component", "total", "members"])

    sums = points.mapInArrow(run, "cluster int, component int, total long, members long")
    rows = sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect()
    found: dict[int, tuple[int, list[int]]] = {}
    for row in sorted(rows):
        found.setdefault(row["cluster"], (row["members"], []))[1].append(row["total"])
    return found


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    size: int = 64,
    scale: int = 256,
    seed: int = 2,
    pivots: int = 56,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for every usable vector.

    Components become whole numbers, ``floor(scale * x)``, and all arithmetic on them is exact, so the result
    does not depend on partitioning. The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``. Each round assigns every vector to the nearest centroid (squared Euclidean distance, ties
    to the smaller number) and moves every centroid that has vectors to their mean, rounded down.
    ``distance`` is squared, the inertias are its sums over the cluster and over everything, and
    ``centroid_sha256`` identifies the final centroid.

    Vectors that are null, of another length than ``size``, or hold a component that is null, not finite or at
    least 2^19 in size are left out. With fewer vectors than ``clusters``, each starts a cluster. Repeated rows
    and repeated ids count as often as they occur. Without usable vectors the result is empty. Only the
    centroids (``clusters`` times ``size`` numbers) pass through the driver."""
    points = whole_vectors(vectors, id_column, vector_column, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(order, "whole").limit(max(clusters, pivots)).collect()
    if not first:
        return points.select(
            F.col("id").alias(id_column),
            *[F.lit(None).cast(t).alias(c) for c, t in [("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string")]],
        )
    first = np.array([row["whole"] for row in first], np.int64)
    centroids, simplex = first[:clusters].copy(), Simplex(first[:pivots])
    points = stored(with_apexes(points, simplex), "apexes")
    for _ in range(rounds):
        for cluster, (members, totals) in cluster_sums(points, centroids, simplex).items():
            centroids[cluster] = [total // members for total in totals]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = nearest(matrix(batch.column("whole")), matrix(batch.column("apex")), centroids, simplex)
                yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found)], ["id", "cluster", "distance"])

    assigned = points.mapInArrow(assign, f"id {points.schema['id'].dataType.simpleString()}, cluster int, distance long")
    assigned = stored(assigned, "assigned")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    return assigned.select(
        F.col("id").alias(id_column),
        "cluster",
        "distance",
        F.array(*[F.lit(inertia.get(c, 0)).cast("long") for c in range(len(centroids))])[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"),
    )
