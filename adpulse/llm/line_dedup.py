"""Repeated and nearly repeated lines of a corpus, of which one occurrence stays.

Lines are compared without case, marks and spacing.  Candidates are lines of
like length that share a key.  A short line has all its runs of a few
characters as keys, one of which survives as many edits as the line may have.  A
longer line has pairs of neighbouring words: those with the smallest hashes,
pairs of long words first, as these are rare.  An edited line keeps most of
them wherever the edits are.  Candidates link when their edit distance is
small, and links join lines into groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.edit_distance import close_pairs, runs_of_three
from adpulse.llm.linking import distinct_buckets, linked_groups, merged_buckets, records, shared_buckets
from adpulse.llm.slotfilter import may_hold, slot_filter
from adpulse.llm.words import ALPHANUMERIC, in_slices, mix, words_of
from adpulse.workspace import brief_shuffles, briefly_stored, stored

#: Lines of fewer characters are compared by runs of characters.
_SHORT = 45
#: Word pairs of a longer line that serve as keys.
_PAIRS = 16
#: Two words with so many characters together are rarely neighbours by chance.
_LONG_PAIR = 12
#: Other pairs are keys only of lines with fewer keys than this.
_ENOUGH = 8
#: Scripts that set no blanks between words.
_UNSPACED = regex.compile(r"[\p{Thai}\p{Lao}\p{Myanmar}\p{Khmer}\p{Hiragana}\p{Katakana}\p{Han}]")
#: Words of so many characters are cut up like unspaced ones.
_LONG_WORD = 20
#: 64-bit words of a line's sketch.
_SKETCH_WORDS = 8
_ABOUT = np.dtype([("chars", "<i4"), ("sketch", "<u8", _SKETCH_WORDS)])
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Parts of all keys that are shuffled one after another, so that only one lies on disk at a time.
_SHARES = 4
#: Bits of a word pair's hash; the others number the lines while they are sorted.
_PAIR_BITS = 44


def _runs(codes: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` characters from each of ``places`` on."""
    total = np.zeros(len(places), dtype=np.uint64)
    for i in range(size):
        total = total * _STEP + codes[places + i]
    return mix(total)


@cache
def _unspaced() -> np.ndarray:
    """Whether each code point belongs to a script that sets no blanks between words."""
    every = "".join(chr(i) if not 0xD800 <= i < 0xE000 else " " for i in range(0x110000))
    table = np.zeros(len(every), dtype=bool)
    table[[m.start() for m in _UNSPACED.finditer(every)]] = True
    return table


class _Lines:
    """The lines with a word in a column of texts.

    ``row`` and ``at`` tell where each stands, ``hash`` is one of its words, and ``plain`` has these in lower case
    with a blank between them.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = words_of(pc.utf8_lower(texts), ALPHANUMERIC, fold_case=False)
        row = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
        at = breaks[words.starts] - breaks[words.offsets[row]]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1])
        first = np.flatnonzero(new)
        self.row, self.at = row[first], at[first]
        self.words, self.line = words.hashes, np.cumsum(new) - 1
        placed = mix(words.hashes + (np.arange(len(row)) - first[self.line]).astype(np.uint64) * _STEP)
        self.hash = (np.add.reduceat(placed, first) if len(first) else placed).view(np.int64)

        # Of what stands between two words of a line, one blank stays.
        kept, data = ALPHANUMERIC[words.data], words.data.copy()
        between = words.ends[:-1][~new[1:]]
        kept[between], data[between] = True, 32
        joined = data[kept].tobytes()
        self.codes = np.frombuffer(joined.decode().encode("utf-32-le"), dtype="<u4")
        begun = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        self.letters = begun[words.ends] - begun[words.starts]
        room = self.letters + np.append(~new[1:], False)[: len(row)]
        self.starts = np.cumsum(room) - room  # of each word among ``codes``
        self.chars = np.add.reduceat(room, first) if len(first) else room
        room = words.ends - words.starts + room - self.letters
        ends = np.cumsum(np.append(0, np.add.reduceat(room, first) if len(first) else room))
        self.plain = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(joined))
        self.line_of_char = np.repeat(np.arange(len(first)), self.chars)

    def about(self) -> np.ndarray:
        """The length of each line and the parity of each of 512 groups of its runs of three characters; an edit flips six at most."""
        found = np.zeros(len(self.chars), dtype=_ABOUT)
        found["chars"] = self.chars
        if len(self.codes) > 2:
            line, size, block = self.line_of_char[:-2], 64 * _SKETCH_WORDS, 4096
            group = (runs_of_three(self.codes) >> np.uint64(55)).astype(np.int64)
            inside = self.line_of_char[2:] == line
            line, group = line[inside], group[inside]
            for low in range(0, len(found), block):
                own, n = slice(*np.searchsorted(line, [low, low + block])), len(found[low : low + block])
                odd = np.bincount((line[own] - low) * size + group[own], minlength=n * size) & 1
                found["sketch"][low : low + n] = np.packbits(odd.astype(np.uint8)).view(np.uint64).reshape(-1, _SKETCH_WORDS)
        return found

    def _short_keys(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        lines, keys, free = [], [], 100 - percent
        # For each number of edits that a short line and one like it may have between them.
        for edits in range(1, free * _SHORT // 100 + 1):
            # The longer one has at least so many characters, and they leave a run of this size untouched.
            longest = -(-100 * edits // free)
            size = -(-(longest - edits) // (edits + 1))
            fits = (self.chars < _SHORT) & (self.chars * free // 100 <= edits) & (self.chars * free // percent >= edits)
            places = np.flatnonzero(fits[self.line_of_char])
            places = places[places + size <= len(self.codes)]
            own = places[self.line_of_char[places] == self.line_of_char[places + size - 1]]
            lines.append(self.line_of_char[own])
            keys.append(_runs(self.codes, own, size) + np.uint64(edits))
        return np.concatenate([self.line[:0], *lines]), np.concatenate([self.words[:0], *keys])

    def _long_keys(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        # Long and unspaced words are cut into all their runs of three characters.
        unspaced = np.concatenate([[0], np.cumsum(_unspaced()[self.codes])])
        cut = (unspaced[self.starts + self.letters] > unspaced[self.starts]) & (self.letters > 3)
        cut |= self.letters >= _LONG_WORD
        each = np.where(cut, self.letters - 2, 1)
        word = np.repeat(np.arange(len(each)), each)
        unit, within = self.words[word], cut[word]
        place = self.starts[word] + np.arange(len(word)) - (np.cumsum(each) - each)[word]
        unit[within] = _runs(self.codes, place[within], 3)
        size, of_line = np.where(cut, 3, self.letters)[word], self.line[word]

        wanted = (100 * self.chars >= percent * _SHORT)[of_line]
        lines, pairs = [], []
        for step in (1, 2):
            own = np.flatnonzero((of_line[:-step] == of_line[step:]) & wanted[step:])
            pair = mix(unit[own] * _STEP + unit[own + step]) >> np.uint64(65 - _PAIR_BITS)
            common = size[own] + size[own + step] < _LONG_PAIR
            pairs.append(pair | common.astype(np.uint64) << np.uint64(_PAIR_BITS - 1))
            lines.append(of_line[own])
        line, pair = np.concatenate(lines), np.concatenate(pairs)
        found, block = [], 1 << (64 - _PAIR_BITS)
        for low in range(0, len(self.chars), block):
            inside = (line >= low) & (line < low + block)
            both = np.sort((line[inside] - low).astype(np.uint64) << np.uint64(_PAIR_BITS) | pair[inside])
            both = both[np.append(True, both[1:] != both[:-1])[: len(both)]]
            at = (both >> np.uint64(_PAIR_BITS)).astype(np.int64)
            common = both >> np.uint64(_PAIR_BITS - 1) & np.uint64(1) > 0
            first = np.arange(len(at)) - np.searchsorted(at, at) < np.where(common, _ENOUGH, _PAIRS)
            found.append((at[first] + low, both[first] & np.uint64((1 << _PAIR_BITS) - 1)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def keys(self, percent: int, chosen: np.ndarray) -> pa.Array:
        """The keys of each of the ``chosen`` lines; others have none."""
        line, key = (np.concatenate(x) for x in zip(self._short_keys(percent), self._long_keys(percent), strict=True))
        line, key = line[chosen[line]], key[chosen[line]]
        ends = np.concatenate([[0], np.cumsum(np.bincount(line, minlength=len(self.chars)))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key[np.argsort(line, kind="stable")].view(np.int64)))


def _described(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """(doc, at, line, chars, about, keys, plain) for each line with a word.

    ``about`` has the length and a sketch of the characters.  Of copies that a task meets together, only
    one has keys, words and ``about``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 1):
            found = _Lines(part.column(1))
            n = len(found.hash)
            if not n:
                continue
            first = np.zeros(n, dtype=bool)
            first[np.unique(found.hash, return_index=True)[1]] = True
            plain = pc.if_else(pa.array(first), found.plain, pa.scalar(None, pa.large_string())).cast(pa.string())
            yield pa.record_batch(
                [part.column(0).take(pa.array(found.row)), pa.array(found.at, pa.int32()), pa.array(found.hash), pa.array(found.chars, pa.int32()),
                 pc.if_else(pa.array(first), records(found.about()), pa.scalar(None, pa.binary())), found.keys(percent, first), plain],
                names=["doc", "at", "line", "chars", "about", "keys", "plain"],
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"doc {kind}, at int, line long, chars int, about binary, keys array<long>, plain string"
    return docs.where(F.col(key).isNotNull()).select(key, text).mapInArrow(run, schema)


def _buckets(places: DataFrame, percent: int, share: int) -> DataFrame:
    """(bucket, id): lines under the keys of one ``share`` that they have in common, by class of length and that of the longest like it."""
    own = Window.partitionBy("key")
    keyed = places.select(F.col("line").alias("id"), "chars", F.explode("keys").alias("key")).where(F.pmod("key", F.lit(_SHARES)) == share)
    ends = keyed.withColumns({"low": F.min("id").over(own), "high": F.max("id").over(own)})
    wide = math.log(max(1.5, 100 / percent))
    classes = [F.floor(F.log(F.col("chars") * by) / wide) for by in (1.0, 100 / percent)]
    by_class = ends.where("low != high").select("id", "key", F.explode(F.array_distinct(F.array(*classes))).alias("class"))
    return by_class.select(F.xxhash64("class", "key").alias("bucket"), "id").distinct()


def _of_lines(lines: DataFrame, chosen: DataFrame, *columns: str) -> DataFrame:
    """(line, ``columns``) of the ``chosen`` lines."""
    table = slot_filter(chosen, "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(table.value, batch.column(0).to_numpy())))

    one = lines.where("plain is not null").select("line", *columns)
    few = one.mapInArrow(run, one.schema)
    return few.join(chosen, "line", "left_semi").groupBy("line").agg(*(F.first(c).alias(c) for c in columns))


def _shared(described: DataFrame, percent: int) -> DataFrame:
    """(bucket, id): lines that have keys in common."""
    shares = [stored(shared_buckets(_buckets(described, percent, i)), "lines") for i in range(_SHARES)]
    return merged_buckets(stored(distinct_buckets(reduce(DataFrame.unionByName, shares)), "lines"))


def _links(shared: DataFrame, met: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """(line, group): each line that is nearly like others, with the smallest of its group.

    ``met`` has (line, about, plain) of the lines that share a bucket.
    """
    about = met.select(F.col("line").alias("id"), "about")
    # The line with the most copies leads, as variants mostly come from it.
    ranks = known.select(F.col("line").alias("id"), F.col("n").alias("rank"), F.lit(0).alias("apart"), F.lit(0).alias("size"))
    buckets = stored(shared.join(ranks, "id").select("bucket", "id", "rank", "apart", "size"), "lines")

    def near(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        n, m = x["chars"].astype(np.int64), y["chars"]
        most = np.maximum(n, m) * (100 - percent) // 100
        flipped = np.bitwise_count(x["sketch"] ^ y["sketch"]).sum(axis=1, dtype=np.int64)
        return (most > 0) & (np.abs(n - m) <= most) & (flipped <= 6 * most)

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "lines")
        texts = _of_lines(met, pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct(), "plain")
        left = texts.select(F.col("line").alias("a"), F.col("plain").alias("x"))
        right = texts.select(F.col("line").alias("b"), F.col("plain").alias("y"))
        both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
        return both.mapInArrow(lambda batches: close_pairs(batches, percent), "a long, b long")

    return linked_groups(buckets, about, _ABOUT, near, confirm).select(F.col("src").alias("line"), F.col("dst").alias("group"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90) -> DataFrame:
    """(doc, at, first_doc, first_at): each line to drop, with the occurrence that stays for it.

    The one of the smallest key and line number stays.  Lines without a word
    are no repeats.  Two lines link at an edit distance of at most
    100 - ``percent`` hundredths of the longer one, so very short lines link
    only to their copies.
    """
    with brief_shuffles(docs.sparkSession):
        with briefly_stored(_described(docs, key, text, percent), "lines") as described:
            places = stored(described.select("doc", "at", "line"), "lines")
            shared = _shared(described, percent)
            met = stored(_of_lines(described, shared.select(F.col("id").alias("line")).distinct(), "about", "plain"), "lines")
        known = stored(places.groupBy("line").agg(F.min(F.struct("doc", "at")).alias("first"), F.count(F.lit(1)).alias("n")), "lines")
        links = _links(shared, met, known, percent)
    grouped = known.join(links, "line", "left").withColumn("group", F.coalesce("group", "line"))
    stays = grouped.groupBy("group").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1")
    first = grouped.select("line", "group").join(stays, "group").select("line", "first")
    return places.select("doc", "at", "line").join(first, "line").where(F.struct("doc", "at") != F.col("first")).select(
        "doc", "at", F.col("first.doc").alias("first_doc"), F.col("first.at").alias("first_at")
    )


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, and ``dropped_lines``, their number.

    All other columns, lines and line breaks stay as they are.  A null or
    empty text, and a row without a key, stay too.  Rows that repeat a key
    count as one document, so they keep the same lines.
    """
    gone = repeated_lines(docs, key, text, percent)
    with brief_shuffles(docs.sparkSession):
        # With its size known, Spark sends a small table to the documents instead of shuffling all texts.
        per_doc = stored(gone.groupBy(F.col("doc").alias("_doc")).agg(F.array_sort(F.collect_set("at")).alias("_gone")), "lines")
    lines = F.split(text, "\n")
    before = F.concat(F.array(F.lit(-1)), "_gone")
    after = F.concat("_gone", F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1)))
    joined = docs.join(per_doc, F.col(key) == F.col("_doc"), "left")
    count = F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long")
    changed = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumns({text: changed, "dropped_lines": count}).drop("_doc", "_gone")
