"""Clusters of small vectors, compared with plain arithmetic on whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

from adpulse.llm.centroids import cluster

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    known = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    ranked = sorted(known, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in ranked[:k]]

    def nearest(v: list[int]) -> tuple[int, int]:
        distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        own = [[v for _, v in known if nearest(v)[0] == c] for c in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(own, centroids, strict=True)]
    won = [(i, *nearest(v)) for i, v in known]
    sums = [sum(d for _, c, d in won if c == n) for n in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, sums[c], sum(sums), digests[c]) for i, c, d in won)


def test_clusters_equal_plain_arithmetic_with_ties_copies_and_empty_clusters(spark):
    dice = random.Random(4)
    # Few distinct values in few places, so that many vectors are equal or as near to one centroid as to another.
    rows = [(i, [dice.choice([-1.5, -0.25, 0.0, 0.25]) for _ in range(3)]) for i in range(150)]
    rows += [(i + 1000, [0.25, 0.25, 0.25]) for i in range(80)]
    odd = [(2000, None), (2001, [1.0, 2.0]), (2002, [1.0, None, 2.0]), (2003, [1.0, math.nan, 2.0]), (2004, [1.0, math.inf, 2.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(4)
    found = cluster(vectors, k=12, rounds=3, width=3)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 12, 3)


def test_fewer_vectors_than_centroids_and_none(spark):
    some = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [0.0, 1.0], ""), (2, [0.0, 1.0], "")], SCHEMA)
    assert [r.distance for r in cluster(some, k=5, width=2).collect()] == [0, 0, 0]
    assert cluster(some.where("vec_id > 2"), k=5, width=2).collect() == []
