"""Connecting the members of candidate buckets without comparing all pairs in a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.components import component_stars
from adpulse.workspace import stored


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """The rows of (bucket, id, ...) whose bucket has more than one id."""
    own = Window.partitionBy("bucket")
    ends = buckets.withColumns({"low": F.min("id").over(own), "high": F.max("id").over(own)})
    return ends.where("low != high").drop("low", "high")


def distinct_buckets(buckets: DataFrame) -> DataFrame:
    """Without buckets of one member, and one bucket for all that have the same members.

    ``buckets`` has (bucket, id, ...).  Near copies meet in very many buckets,
    nearly all of which say the same.
    """
    members = buckets.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high"),
        F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
    )
    kept = members.where("low != high").groupBy("n", "low", "high", "x", "y").agg(F.min("bucket").alias("bucket"))
    return buckets.join(kept.select("bucket"), "bucket")


def merged_buckets(buckets: DataFrame) -> DataFrame:
    """(bucket, id) with fewer buckets; any two ids that shared one still do.

    Members of a group of near copies meet in many buckets, each of which
    lacks a few of them.  Buckets of one smallest id, and then those of one
    largest id, become one where all of its members have fewer pairs than the
    single buckets.
    """
    own = Window.partitionBy("bucket")
    for end in (F.min, F.max):
        ends = buckets.withColumns({"end": end("id").over(own), "n": F.count(F.lit(1)).over(own)})
        members = ends.groupBy("end", "id").agg(F.sum("n").alias("n"))
        sizes = members.groupBy("end").agg(F.count(F.lit(1)).cast("double").alias("all"), F.sum("n").alias("n"))
        one = sizes.where("all * all <= n").select("end", F.lit(True).alias("one"))
        # A merged bucket may get the number of another one: they only have more members then.
        bucket = F.when(F.col("one"), F.xxhash64("end")).otherwise(F.col("bucket"))
        buckets = ends.join(one, "end", "left").select(bucket.alias("bucket"), "id").distinct()
        buckets = stored(buckets, "buckets")
    return buckets


def records(values: np.ndarray) -> pa.Array:
    """A structured array as a binary column."""
    size = values.dtype.itemsize
    ends = np.arange(len(values) + 1, dtype=np.int32) * size
    return pa.BinaryArray.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())])


def _values(column: pa.Array, kind: np.dtype) -> np.ndarray:
    if not len(column):
        return np.zeros(0, dtype=kind)
    _, ends, data = column.buffers()
    first = int(np.frombuffer(ends, dtype=np.int32)[column.offset])
    return np.frombuffer(data, dtype=kind, count=len(column), offset=first)


def _near_pairs(met: DataFrame, kind: np.dtype, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(a, b), the smaller id first, of the rows (id, about, other_id, other_about) that may link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = near(_values(batch.column(1), kind), _values(batch.column(3), kind))
            x, y = (batch.column(i).to_numpy()[kept] for i in (0, 2))
            yield pa.record_batch([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])

    return met.select("id", "about", "other_id", "other_about").mapInArrow(run, "a long, b long").distinct()


def _may_link() -> Column:
    """Whether ``apart`` and ``size`` of two members that met allow them to link."""
    more = F.col("size") - F.col("other_size")
    return (F.col("apart") <= more) & (F.col("other_apart") <= -more)


def _unmet(buckets: DataFrame, stars: DataFrame) -> DataFrame:
    """(bucket, id, apart, size, group, led): members that may link to another one than their bucket's leader.

    ``led`` tells who is in the leader's group.  A bucket of which the others are all in one group is done.
    """
    bucket = Window.partitionBy("bucket")
    own = buckets.join(stars, "id", "left").withColumn("group", F.coalesce("group", "id"))
    own = own.withColumn("lead", F.max_by(F.struct("id", "group"), F.struct("rank", "id")).over(bucket)).where("id != lead.id")
    own = own.withColumn("least", F.min("size").over(bucket)).where("apart <= size - least")
    own = own.withColumns({"low": F.min("group").over(bucket), "high": F.max("group").over(bucket)}).where("low != high")
    return own.select("bucket", "id", "apart", "size", "group", (F.col("group") == F.col("lead.group")).alias("led"))


def linked_groups(
    buckets: DataFrame,
    about: DataFrame,
    kind: np.dtype,
    near: Callable[[np.ndarray, np.ndarray], np.ndarray],
    confirm: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """(src, dst): each id linked to others, with the smallest id that links lead to.

    ``buckets`` has (bucket, id, rank, apart, size): ids that share a bucket
    may link, unless ``apart`` of one is above what its ``size`` is more than
    the other's.  ``about`` has (id, about), the latter a column of ``records``
    of the type ``kind``, from which ``near`` tells for two arrays of them
    which pairs still may, and ``confirm`` gets pairs (a, b) and returns those
    that do.  First every member is compared with its bucket's leader, the
    member of the highest rank.  Members that this connects need no comparison
    with each other, so only pairs that are still apart follow, each of them
    once: groups of thousands of copies cost a comparison per member, and no
    link is lost.
    """
    of_lead = ("id", "apart", "size", "about")
    lead = F.max_by(F.struct(*of_lead), F.struct("rank", "id")).over(Window.partitionBy("bucket"))
    led = buckets.join(about, "id").withColumn("lead", lead).where("id != lead.id")
    tried = led.select(*of_lead, *(F.col(f"lead.{c}").alias(f"other_{c}") for c in of_lead)).where(_may_link())
    first = confirm(_near_pairs(tried, kind, near)).select(F.col("b").alias("src"), F.col("a").alias("dst")).checkpoint()
    stars = component_stars(first).select(F.col("src").alias("id"), F.col("dst").alias("group"))

    left = stored(_unmet(buckets, stars), "buckets").join(about, "id")
    others = left.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("id", "group", "apart", "size", "about", "led")))
    # Two members outside the leader's group meet twice, of which once will do.
    once = F.col("other_led") | (F.col("id") < F.col("other_id"))
    more = left.where("not led").join(others, "bucket").where((F.col("group") != F.col("other_group")) & _may_link() & once)
    second = confirm(_near_pairs(more, kind, near)).select(F.col("b").alias("src"), F.col("a").alias("dst"))
    return component_stars(first.unionByName(second))
