"""Exact k-means over whole-number vectors that skips most distances.

Every vector remembers its nearest and second-nearest centroid, an upper bound
of its distance to the first and a lower bound of that to all others.  Bounds
that still hold after the centroids moved settle a vector at once.  For the
rest the search starts from whichever remembered centroid is closer now and
goes through that centroid's neighbours by distance; every nearer centroid
found shrinks the ball in which others can lie.  Distances that decide are
compared as integers, so results do not depend on rounding or partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrec.llm.text import record_batch, stored
from cartrec.llm.vector_search import whole_terms

# Largest size of a scaled component; squared distances then fit 64 bits.
LARGEST = 1 << 26
# Bounds are kept as doubles; this share covers their rounding.
SLACK = 1e-9

_STATE = {"near": pa.int32(), "second": pa.int32(), "upper": pa.float64(), "lower": pa.float64()}


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to the centroid in the same row."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Neighbours:
    """Centroids with each one's others sorted by distance."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray):
        self.centroids, self.moved = centroids, moved
        apart = np.sqrt(np.array([((centroids - c) ** 2).sum(axis=1) for c in centroids], float))
        self.order = np.argsort(apart, axis=1, kind="stable")
        # Each centroid comes first in its own list, also before equal ones.
        for i, row in enumerate(self.order):
            self.order[i] = np.concatenate(([i], row[row != i]))
        self.apart = np.take_along_axis(apart, self.order, 1)

    def assign(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state of all vectors after the centroids moved."""
        near, second = near.copy(), second.copy()
        upper = upper + self.moved[near]
        lower = np.maximum(lower - self.moved.max(initial=0), 0)
        if len(self.centroids) == 1:
            return near, second, upper, lower
        half = self.apart[:, 1] / 2
        beyond = lambda rows: upper[rows] * (1 + SLACK) >= np.maximum(lower[rows], half[near[rows]]) * (1 - SLACK)
        rows = np.flatnonzero(beyond(slice(None)))
        upper[rows] = np.sqrt(_squares(vectors[rows], self.centroids[near[rows]]))
        rows = rows[beyond(rows)]
        near[rows], second[rows], upper[rows], lower[rows] = self._search(vectors[rows], near[rows], second[rows])
        return near, second, upper, lower

    def _search(self, vectors: np.ndarray, near: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """The two nearest centroids of each vector and their distances."""
        first, other = _squares(vectors, self.centroids[near]), _squares(vectors, self.centroids[second])
        swap = (other < first) | ((other == first) & (second < near))
        near, second = np.where(swap, second, near), np.where(swap, near, second)
        first, other = np.where(swap, other, first), np.where(swap, first, other)
        start, reach = near.copy(), np.sqrt(first)
        active = np.arange(len(vectors))
        for place in range(1, len(self.centroids)):
            # A centroid nearer than the second lies within this ball.
            ball = (reach[active] + np.sqrt(other[active])) * (1 + SLACK)
            active = active[self.apart[start[active], place] <= ball]
            if not len(active):
                break
            tried = self.order[start[active], place]
            new = (tried != near[active]) & (tried != second[active])
            rows, tried = active[new], tried[new]
            found = _squares(vectors[rows], self.centroids[tried])
            best = (found < first[rows]) | ((found == first[rows]) & (tried < near[rows]))
            closer = ~best & ((found < other[rows]) | ((found == other[rows]) & (tried < second[rows])))
            up, side = rows[best], rows[closer]
            second[up], other[up] = near[up], first[up]
            near[up], first[up] = tried[best], found[best]
            second[side], other[side] = tried[closer], found[closer]
        return near, second, np.sqrt(first), np.sqrt(other)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _assigned(rows: DataFrame, neighbours: Neighbours, size: int) -> DataFrame:
    """``rows`` with their state after one round."""
    shared = rows.sparkSession.sparkContext.broadcast(neighbours)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = shared.value.assign(_matrix(batch["terms"], size), *(batch[c].to_numpy() for c in _STATE))
            for name, values in zip(_STATE, state):
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(values, _STATE[name]))
            yield batch

    return rows.mapInArrow(assign, rows.schema)


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's componentwise floor(sum / count); empty ones stay.

    Every task adds up its own vectors, so one row per task and cluster moves.
    """
    k, size = centroids.shape
    arrow = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            near = batch["near"].to_numpy()
            n += np.bincount(near, minlength=k)
            np.add.at(sums, near, _matrix(batch["terms"], size))
        used = np.flatnonzero(n)
        yield record_batch(arrow, [used, n[used], list(sums[used])])

    parts = rows.select("near", "terms").mapInArrow(add, "cluster int, n long, sums array<long>")
    total = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")
    )
    means = centroids.copy()
    for row in total.collect():  # k times size rows
        means[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return means


def cluster(
    vectors: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, vector: str = "embedding", scale: int = 256, seed: int = 2
) -> DataFrame:
    """Cluster the vectors of ``size`` components around ``k`` centroids.

    Components x become floor(scale * x).  The centroids start as the k vectors
    whose sha256 of ``<seed>:<vec_id>`` is smallest, fewer if there are fewer
    vectors.  Each of ``rounds`` rounds assigns every vector to its nearest
    centroid, ties to the smaller number, and moves each centroid to the floor
    of its vectors' mean; a last assignment follows.

    Vectors that are NULL, of another length, or hold a component that is NULL
    or not finite are left out; repeated rows stay; rows without a vec_id are
    clustered but start no centroid while others are left; an empty table gives
    no rows.  A scaled component beyond 2**26 fails the job.  Columns: vec_id,
    cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.
    """
    spark = vectors.sparkSession
    fits = F.forall("terms", lambda x: F.abs(x) <= LARGEST)
    rows = (
        vectors.filter(F.size(vector) == size)
        .select(F.col("vec_id").cast("long").alias("vec_id"), whole_terms(F.col(vector), scale).alias("terms")).filter("terms IS NOT NULL")
        .select("vec_id", F.when(fits, F.col("terms")).otherwise(F.raise_error(F.lit("vector component too large to cluster"))).alias("terms"))
    )
    infinity = F.lit(float("inf"))
    rows = stored(rows.select("*", F.lit(0).alias("near"), F.lit(1).alias("second"), infinity.alias("upper"), F.lit(0.0).alias("lower")), "whole-vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.select("terms").orderBy(by_hash.asc_nulls_last(), "terms").limit(k).collect()
    centroids = np.array([r["terms"] for r in first], np.int64).reshape(-1, size)
    moved = np.zeros(len(centroids))
    for n in range(rounds + 1 if len(first) else 0):
        rows = stored(_assigned(rows, Neighbours(centroids, moved), size), "assigned-vectors")
        if n < rounds:
            means = _means(rows, centroids)
            moved, centroids = np.sqrt(_squares(means, centroids)), means
    return _described(rows, centroids)


def _described(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector's cluster and distance, with sums over clusters."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(centroids)
    arrow = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch["near"].to_numpy()
            yield record_batch(arrow, [batch["vec_id"], near, _squares(_matrix(batch["terms"], shared.value.shape[1]), shared.value[near])])

    found = rows.select("vec_id", "near", "terms").mapInArrow(measure, "vec_id long, cluster int, distance long")
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    totals = [(i, t, sum(inertia.values()), digest(centroids[i])) for i, t in inertia.items()]
    totals = spark.createDataFrame(totals, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
