"""Near-duplicate documents: all links at a Jaccard similarity of word shingles, by PartEnum signatures.

The shingle domain is cut into partitions, in a number that depends on the
size band of a set.  Two sets at the threshold differ in few elements, so
most partitions hold the same elements in both, and the hash of a
partition's elements is a signature that both have.  Counts turn this into a
filter: a set whose signatures mostly occur nowhere else has no partner,
however many documents share a passage with it.  Shingles that no other
candidate has count against a pair as well, before sets are paired at all.
What remains is compared exactly.

Texts are read three times (set sizes, signatures, and sets of the few
candidates), which is cheaper than storing all shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.linking import distinct_buckets, linked_groups, merged_buckets, records
from adpulse.llm.slotfilter import may_hold, slot_filter
from adpulse.llm.words import NOT_SPACE, in_slices, mix, shingles, words_of
from adpulse.workspace import brief_shuffles

#: Partitions of the shingle domain for each element of the largest set of a band.
PARTITIONS_PER_ELEMENT = 0.4
#: Signatures that two similar sets are asked to share, if they must share so many at all.
SHARED = 12
#: 64-bit words of a sketch.
SKETCH_WORDS = 16
_ABOUT = np.dtype([("size", "<i4"), ("sketch", "<u8", SKETCH_WORDS)])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in in_slices(batches, 1):
        words = words_of(part.column(1), NOT_SPACE)
        b = words.bounds
        yield part, [shingles(words.hashes[b[i] : b[i + 1]], size) for i in range(part.num_rows)]


def _digest(elements: np.ndarray) -> int:
    """One value for a whole set; sets of the same digest are taken as equal."""
    return int(mix(np.array([mix(elements + np.uint64(1)).sum(dtype=np.uint64)], dtype=np.uint64)).view(np.int64)[0])


def _band(size: int) -> int:
    return max(size - 1, 0).bit_length()


def _fewest(values: np.ndarray, need: int) -> tuple[np.ndarray, int]:
    """The smallest of a set's signatures, and how many of them a partner has among its own smallest.

    If both have ``need`` in common, the first few of these are followed by the others in either set, so the
    largest signatures needn't be stored.
    """
    few = min(need, SHARED)
    return np.sort(values)[: len(values) - need + few], few


def signatures(elements: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """(signatures, how many of them at least a partner has as well) for each scheme that a set takes part in.

    A pair belongs to the size band of its larger set, so a set near the top
    of its band has signatures for the next band too.  The lowest two bits of
    a signature tell schemes of one set apart.
    """
    n = len(elements)
    largest = n * 100 // percent
    for band in sorted({_band(n), _band(largest)}):
        differ = (n + min(largest, 1 << band)) * (100 - percent) // (100 + percent)
        parts = int(PARTITIONS_PER_ELEMENT * (1 << band)) + 8
        place = ((elements >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(parts)))
        sums = np.add.reduceat(mix(elements + np.uint64(band + 1)), starts)
        common = len(starts) - differ
        yield _fewest((mix(sums) & ~np.uint64(3)) | np.uint64(band % 2), max(common, 1))
        if common < 1:
            # Too few partitions hold elements to tell: here each element is a partition.
            yield _fewest((mix(elements + np.uint64(band + 1)) & ~np.uint64(3)) | np.uint64(2 + band % 2), max(n - differ, 1))


def shingle_sets(docs: DataFrame, key: str, text: str, size: int = 5) -> DataFrame:
    """(key, digest, n_shingles) per row; a text without words has the size 0 and no digest."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, size):
            yield pa.record_batch(
                [part.column(0), pa.array([_digest(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64())],
                names=["key", "digest", "n_shingles"],
            )

    return docs.select(key, text).mapInArrow(run, f"key {kind}, digest long, n_shingles long")


def _signature_rows(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task have the same signatures
        for _, sets in _sets(batches, size):
            found, digests, needs = [], [], []
            for s in sets:
                if not len(s) or (d := _digest(s)) in seen:
                    continue
                seen.add(d)
                for values, need in signatures(s, percent):
                    found.append(values)
                    digests.append(np.full(len(values), d))
                    needs.append(np.full(len(values), need, dtype=np.int32))
            if found:
                yield pa.record_batch(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(digests)),
                     pa.array(np.concatenate(needs))],
                    names=["signature", "digest", "need"],
                )

    return docs.select(key, text).mapInArrow(run, "signature long, digest long, need int")


def _candidates(rows: DataFrame) -> DataFrame:
    """(bucket, id, rank): sets with enough shared signatures, under the rarest that they must share.

    Of the signatures in order of frequency, a pair with ``need`` in common
    has one among all but the last ``need - 1`` of either set.
    """
    shared = rows.selectExpr(
        "signature", "digest", "need",
        "count(*) over (partition by signature) as n",
        "min(digest) over (partition by signature) as low",
        "max(digest) over (partition by signature) as high",
    ).where("low != high")
    per_set = shared.groupBy("digest", "need", F.col("signature").bitwiseAND(F.lit(3)).alias("scheme")).agg(
        F.array_sort(F.collect_set(F.struct("n", "signature"))).alias("common")
    )
    spare = F.size("common") - F.col("need")
    return per_set.where(spare >= 0).select(
        F.explode(F.slice("common", F.lit(1), spare + 1)).alias("s"), F.col("digest").alias("id"), spare.alias("rank")
    ).select(F.col("s.signature").alias("bucket"), "id", "rank")


def _sketch(elements: np.ndarray) -> np.ndarray:
    """A bit for the parity of each of 1024 parts of a set: sketches differ in no more bits than sets in elements."""
    odd = np.bincount((elements >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _near(percent: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether sizes and sketches allow two sets to link."""

    def near(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count(x["sketch"] ^ y["sketch"]).sum(axis=1, dtype=np.int64)
        return (100 + percent) * differ <= (100 - percent) * (x["size"].astype(np.int64) + y["size"])

    return near


def _sets_of(docs: DataFrame, key: str, text: str, size: int, chosen: DataFrame) -> DataFrame:
    """(digest, elements, about) of the documents whose keys ``chosen`` has; a few others may come along."""
    table = slot_filter(chosen, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def kept() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
                yield batch.filter(pa.array(may_hold(table.value, keys)))

        for _, sets in _sets(kept(), size):
            sets = [s for s in sets if len(s)]
            about = np.array([(len(s), _sketch(s)) for s in sets], dtype=_ABOUT)
            yield pa.record_batch(
                [pa.array([_digest(s) for s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 records(about)],
                names=["digest", "elements", "about"],
            )

    return docs.select(key, text).mapInArrow(run, "digest long, elements array<long>, about binary")


def _apart(elements: DataFrame, percent: int) -> DataFrame:
    """(id, apart): for two sets that link, the sum of ``apart`` is 0 at most.

    Elements that only one set has are in no intersection, so two sets differ in all that either has of them.
    """
    each = elements.select("digest", F.explode("elements").alias("element"))
    owners = each.groupBy("element").agg(F.min("digest").alias("id"), F.max("digest").alias("last"))
    own = owners.where("id = last").groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    sizes = elements.groupBy(F.col("digest").alias("id")).agg(F.first(F.size("elements")).alias("n"))
    apart = (100 + percent) * F.coalesce("own", F.lit(0)) - (100 - percent) * F.col("n").cast("long")
    return sizes.join(own, "id", "left").select("id", apart.alias("apart"))


def _links(docs: DataFrame, sets: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """(src, dst): the digest of each set that is linked to others, with the smallest of its group."""
    shared = distinct_buckets(_candidates(_signature_rows(docs, key, text, size, percent)).checkpoint()).checkpoint()
    ranks = shared.groupBy("id").agg(F.max("rank").alias("rank"))
    buckets = merged_buckets(shared.select("bucket", "id").distinct()).join(ranks, "id")
    chosen = (
        sets.join(buckets.select(F.col("id").alias("digest")).distinct(), "digest")
        .groupBy("digest").agg(F.min("key").alias("key"))
    )
    elements = _sets_of(docs, key, text, size, chosen).checkpoint()

    def confirm(pairs: DataFrame) -> DataFrame:
        left = elements.select(F.col("digest").alias("a"), F.col("elements").alias("x"))
        right = elements.select(F.col("digest").alias("b"), F.col("elements").alias("y"))
        both = pairs.join(left, "a").join(right, "b")
        common = F.size(F.array_intersect("x", "y"))
        return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b")

    about = elements.groupBy(F.col("digest").alias("id")).agg(F.first("about").alias("about")).checkpoint()
    # An intersection has no more elements than either set shares with others, so ``apart`` is weighed against sizes.
    sizes = elements.groupBy(F.col("digest").alias("id")).agg((percent * F.first(F.size("elements")).cast("long")).alias("size"))
    paired = buckets.join(_apart(elements, percent), "id").join(sizes, "id")
    least = F.min("size").over(Window.partitionBy("bucket"))
    paired = paired.withColumn("least", least).where("apart <= size - least").drop("least")
    return linked_groups(paired.checkpoint(), about, _ABOUT, _near(percent), confirm)


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75
) -> DataFrame:
    """(key, n_shingles, component_id) for each row of ``docs``.

    Two texts link when their sets of ``size``-word shingles (words between
    white space, A to Z lower-cased) have 100 * intersection >= ``percent`` *
    union.  ``component_id`` is the smallest key that links lead to.  ``key``
    is an integer column.  A null or empty text has no shingles and links with
    nothing; a text of fewer words is one shingle; copies link, and rows that
    repeat a key get a row each.  Other columns of ``docs`` are not looked at.
    """
    with brief_shuffles(docs.sparkSession):
        sets = shingle_sets(docs, key, text, size).checkpoint()
        links = _links(docs, sets, key, text, size, percent)
    groups = links.select(F.col("src").alias("digest"), F.col("dst").alias("group"))
    placed = sets.join(groups, "digest", "left").withColumn("group", F.coalesce("group", "digest"))
    first = placed.where("group is not null").groupBy("group").agg(F.min("key").alias("first"))
    return placed.join(first, "group", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("first", "key").alias("component_id")
    )
