"""Connected components of large graphs, by alternating star contractions.

Each round hooks every node's larger neighbours to its smallest neighbour
(large star) and then every node's smaller neighbours to their smallest
(small star).  Edges end up pointing from each node straight to the smallest
id of its component.  The number of rounds grows with the logarithm of the
longest path, whatever the order of the ids along it, so no round limit is
needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    return (
        both.join(low, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        .where("src != dst")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    hooked = edges.join(low, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return hooked.unionByName(low.select("src", F.col("low").alias("dst"))).where("src != dst").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """(src, dst): every node of the graph but the smallest of its component, with that smallest id.

    ``edges`` holds comparable ids in ``src`` and ``dst``; rows with a null
    end, loops and repeated edges are ignored.  Every round is checkpointed,
    so an executor lost late costs one round.
    """
    edges = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges = edges.distinct().checkpoint()
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component_id): the smallest id reachable from each distinct node of ``nodes``.

    Every end of an edge is expected among the nodes; a node without edges is
    its own component.
    """
    stars = component_stars(edges).select(F.col("src").alias("id"), F.col("dst").alias("component_id"))
    return nodes.select("id").distinct().join(stars, "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("component_id")
    )
