"""Benchmark passages in a corpus, found through a positional index of rare words.

Each run of 13 words of a benchmark item is looked up by those of its words
that the corpus uses least, by so many that a near match can't lack them all.
The index has the places of these words only, each with the words around it,
so that the other words of a passage are matched at their distance from a rare
one without reading a text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.slotfilter import may_hold, slot_filter
from adpulse.llm.words import ALPHANUMERIC, in_slices, words_of


def passages(items: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(passage, terms, item): every run of ``size`` words; an item of fewer words is one passage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 1):
            words = words_of(part.column(1), ALPHANUMERIC)
            rows, terms = [], []
            for i in range(part.num_rows):
                own = words.hashes[words.bounds[i] : words.bounds[i + 1]].view(np.int64)
                if len(own):
                    runs = np.lib.stride_tricks.sliding_window_view(own, min(size, len(own)))
                    terms += list(runs)
                    rows += [i] * len(runs)
            yield pa.record_batch(
                [pa.array(terms, pa.list_(pa.int64())), part.column(0).take(pa.array(rows, pa.int64()))],
                names=["terms", "item"],
            )

    found = items.select(F.col(key).cast("string"), text).mapInArrow(run, "terms array<long>, item string")
    return found.select(F.xxhash64("terms").alias("passage"), "terms", "item").distinct()


def term_counts(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """(term, n): how often all texts use each word of ``terms``; a few other words may come along."""
    table = slot_filter(terms, "term")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 0):
            hashes = words_of(part.column(0), ALPHANUMERIC).hashes
            found, n = np.unique(hashes[may_hold(table.value, hashes)].view(np.int64), return_counts=True)
            yield pa.record_batch([pa.array(found), pa.array(n)], names=["term", "n"])

    return docs.select(text).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _around(hashes: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, reach: int) -> np.ndarray:
    """The words up to ``reach`` before and after each place; zeros beyond the text's own from low to high."""
    near = at[:, None] + np.arange(-reach, reach + 1)
    inside = (near >= low[:, None]) & (near < high[:, None])
    return np.where(inside, hashes[np.where(inside, near, 0)], np.uint64(0)).view(np.int64)


def positional_index(docs: DataFrame, key: str, text: str, table: Broadcast, size: int) -> DataFrame:
    """(row, key, n_words, term, at, around): a row per text without a term, and one per place of a term.

    The terms are those that the filter ``table`` may have.  ``around`` has
    the word at the place in the middle and ``size`` - 1 words on either side.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 2):
            words = words_of(part.column(2), ALPHANUMERIC)
            n = np.diff(words.bounds)
            at = np.flatnonzero(may_hold(table.value, words.hashes))
            row = np.searchsorted(words.bounds, at, side="right") - 1
            low, high = words.bounds[row], words.bounds[row + 1]
            blank = [None] * part.num_rows
            every = np.concatenate([np.arange(part.num_rows), row])
            yield pa.record_batch(
                [part.column(0).take(pa.array(every)), part.column(1).take(pa.array(every)), pa.array(n[every]),
                 pa.array(blank + words.hashes[at].view(np.int64).tolist(), pa.int64()),
                 pa.array(blank + (at - low).tolist(), pa.int64()),
                 pa.array(blank + list(_around(words.hashes, at, low, high, size - 1)), pa.list_(pa.int64()))],
                names=["row", "key", "n_words", "term", "at", "around"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), text)
    return rows.mapInArrow(
        run, f"row long, key {kind}, n_words long, term long, at long, around array<long>"
    )


def find_passages(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text", size: int = 13, near_percent: int = 80,
) -> tuple[DataFrame, DataFrame]:
    """(texts, matches): where passages of ``items`` stand in ``docs``.

    ``texts`` has (row, key, n_words) for each row of ``docs``.  ``matches``
    has (row, passage, start, length, exact): an exact match is the whole
    passage in order from word ``start``; otherwise at least ``near_percent``
    of its words stand, in any order, within ``size`` words of one of its rare
    words.  Of matches of a passage that a text has within ``size`` words, those
    of the rarest word count.
    Words are digits, letters and characters beyond ASCII, A to Z lower-cased.
    """
    runs = passages(items, item_key, item_text, size).select("passage", "terms").distinct().checkpoint()
    places = runs.select("passage", "terms", F.posexplode("terms").alias("offset", "term"))
    counts = term_counts(docs, text, places.select("term").distinct())
    # Words that no text has are the rarest: a passage with one can't occur whole, but may nearly.
    first = places.where(F.array_position("terms", F.col("term")) == F.col("offset") + 1)
    known = first.join(counts, "term", "left").groupBy("passage").agg(
        F.first("terms").alias("terms"),
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term"))).alias("words"),
    )
    may_lack = F.floor(F.size("words") * (100 - near_percent) / 100).cast("int")
    rarest = (
        known.select("passage", "terms", F.posexplode(F.slice("words", F.lit(1), may_lack + 1)).alias("rank", "r"))
        .where("r.n > 0").select("passage", "terms", "rank", "r.offset", "r.term").checkpoint()
    )
    index = positional_index(docs, key, text, slot_filter(rarest, "term"), size).checkpoint()
    texts = index.where("term is null").select("row", "key", "n_words")
    length = F.size("terms")
    same = F.slice("around", F.lit(size) - F.col("offset"), length) == F.col("terms")
    near = 100 * F.size(F.array_intersect("terms", "around")) >= near_percent * F.size(F.array_distinct("terms"))
    found = (
        index.where("term is not null").select("row", "term", "at", "around").join(rarest, "term")
        .select("row", "passage", "rank", "at", (F.col("at") - F.col("offset")).alias("start"), length.alias("length"),
                same.alias("exact"), near.alias("near"))
        .where("exact or near")
    )
    close = Window.partitionBy("row", "passage").orderBy("at").rangeBetween(1 - size, size - 1)
    matches = found.withColumn("best", F.min("rank").over(close)).where("exact or rank = best").select(
        "row", "passage", "start", "length", "exact"
    )
    return texts, matches


def contamination(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text", size: int = 13, least_percent: int = 5,
) -> DataFrame:
    """(key, n_words, n_hit, items, contaminated, n_near) for each row of ``docs``.

    ``n_hit`` words lie inside exact matches of passages, ``items`` are the
    sorted keys of the items that these come from, and a text is contaminated
    when hits make up ``least_percent`` of its words or more.  ``n_near``
    counts places that match a passage nearly.  Null and empty texts have no
    words and no hits, and items without words match nothing.  Rows that
    repeat a key count each by itself; repeated items count once; hits of an
    item without a key count, but name no item.
    """
    texts, matches = find_passages(docs, items, key, text, item_key, item_text, size)
    matches = matches.checkpoint()
    spans = matches.groupBy("row").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.struct("start", "length")))).alias("spans"),
        F.count_distinct(F.when(~F.col("exact"), F.col("start"))).alias("n_near"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(a["end"], s["start"]))).alias("n"),
            F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
        ),
        lambda a: a["n"],
    )
    named = (
        matches.where("exact").select("row", "passage").distinct()
        .join(passages(items, item_key, item_text, size).select("passage", "item"), "passage")
        .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    found = texts.join(spans.select("row", covered.alias("n_hit"), "n_near"), "row", "left").join(named, "row", "left")
    found = found.select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )
    bad = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))
    return found.withColumn("contaminated", bad)
