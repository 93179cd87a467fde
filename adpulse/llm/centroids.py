"""Exact clustering of vectors around centroids, in whole numbers.

For every pair of centroids the plane half-way between them is worked out
once, as an integer normal and threshold.  A vector finds its nearest centroid
in a tournament: each test tells from the sign of one sum which of two
centroids is farther, so k - 1 tests leave the nearest, and only its distance
is computed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.workspace import run_dir

#: Components are whole multiples of 1 / SCALE, rounded down.
SCALE = 256
#: Components of this size or more would take squared distances beyond 64 bits.
LARGEST = 1 << 19
_SLICE = 4096


@dataclass(frozen=True)
class Bisectors:
    """``normals[i, j] @ v`` exceeds ``thresholds[i, j]`` where v is nearer to centroid j than to centroid i."""

    centroids: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def between(cls, centroids: np.ndarray) -> Bisectors:
        squares = (centroids**2).sum(1)
        return cls(centroids, 2 * (centroids[None] - centroids[:, None]), squares[None] - squares[:, None])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the nearest centroid, squared distance to it); of equally near ones, the smaller number."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", self.normals[winner, rival], vectors)
            winner[side > self.thresholds[winner, rival]] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(1)


def usable(vector: Column, width: int) -> Column:
    """If a vector has ``width`` components, all of them numbers below LARGEST in size."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == width) & sound, F.lit(False))


def _slices(batches: Iterator[pa.RecordBatch], column: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _SLICE):
            part = batch.slice(at, _SLICE)
            yield part, part.column(column).flatten().to_numpy().reshape(-1, width)


def cluster(
    vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, seed: int = 2, key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster vectors of whole numbers around ``k`` centroids, which are moved ``rounds`` times.

    The centroids start as the vectors whose keys have the smallest hashes with ``seed``.  Each round moves
    every centroid to the mean of its vectors, rounded down in each component; one without vectors stays.
    Returns for each vector (key, cluster, distance, cluster_inertia, inertia, centroid_sha256): its cluster in
    the end, the squared distance, its sums over the cluster and over all, and the checksum of the
    centroid's components, written with commas.

    Vectors of another width, or with a component that is null, infinite, no number or LARGEST or more in size,
    are left out.  Repeated rows count each.  With fewer than ``k`` vectors each is a centroid; without any there is
    no row.  Vectors without a key start as centroids only if others don't suffice.
    """
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType.simpleString()
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = vectors.where(usable(F.col(vector), width)).select(F.col(key).alias("key"), whole.alias("vector"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.orderBy(rank.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, width)

    for _ in range(rounds if first else 0):
        planes = Bisectors.between(centroids)

        def summed(batches: Iterator[pa.RecordBatch], planes: Bisectors = planes) -> Iterator[pa.RecordBatch]:
            """The sum and number of each cluster's vectors in this task."""
            sums = np.zeros((len(planes.centroids), width + 1), dtype=np.int64)
            for _, v in _slices(batches, 0, width):
                won = planes.nearest(v)[0]
                np.add.at(sums, won, np.column_stack([v, np.ones(len(v), dtype=np.int64)]))
            number, place = np.nonzero(sums)
            yield pa.record_batch([pa.array(number), pa.array(place), pa.array(sums[number, place])],
                                  names=["cluster", "place", "total"])

        parts = rows.select("vector").mapInArrow(summed, "cluster long, place long, total long")
        # k times width numbers come to the driver, however many vectors there are.
        totals = np.zeros((len(centroids), width + 1), dtype=np.int64)
        for r in parts.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():
            totals[r.cluster, r.place] = r.total
        n = totals[:, width:]
        centroids = np.where(n > 0, totals[:, :width] // np.maximum(n, 1), centroids)

    planes = Bisectors.between(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, v in _slices(batches, 1, width):
            won, distance = planes.nearest(v)
            yield pa.record_batch([part.column(0), pa.array(won, pa.int32()), pa.array(distance)],
                                  names=["key", "cluster", "distance"])

    path = run_dir(spark, "clusters")
    rows.mapInArrow(assigned, f"key {kind}, cluster int, distance long").write.parquet(path)
    members = spark.read.parquet(path)
    own = {r.cluster: r.total for r in members.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, total, sum(own.values()), digests[c]) for c, total in own.items()]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = members.join(F.broadcast(about), "cluster")
    return found.select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
