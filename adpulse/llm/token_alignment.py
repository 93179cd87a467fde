"""How the tokens of two tokenizers correspond, learned from the texts of a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end, a group ends,
and the tokens of a group are linked with each other.  Most groups hold one
token of each side with the same bytes.  Which id that is follows from the
first side's id alone, so these links are counted in a vector as long as the
vocabulary; only the other pairs of ids are shuffled.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm.bpe import byte_letters
from adpulse.llm.words import in_slices
from adpulse.workspace import run_dir

#: How byte-level tokenizers of this family cut a text before they merge bytes.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The quicker of the two libraries fails on runs of about a million blanks.
_LONG_BLANK = re.compile(r"\s{10000}")
#: Documents whose texts fill so many bytes share one count of their pairs.
_BLOCK_BYTES = 1 << 20

_COLUMNS = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, refs array<int>, times array<int>,"
    " block long, pairs array<long>, docs array<long>"
)


class TokenizerPair:
    """A byte-level tokenizer (a) and a sentence-piece tokenizer (b) that puts a blank before each text."""

    def __init__(self, a_path: str, b_path: str) -> None:
        self._whole = Tokenizer.from_file(a_path)
        self._whole.encode_special_tokens = True
        with open(a_path, encoding="utf-8") as f:
            names = json.load(f)["model"]["vocab"]
        special = {t.content for t in self._whole.get_added_tokens_decoder().values()}
        byte = {letter: b for b, letter in byte_letters().items()}
        ranks = {bytes(byte[c] for c in name): i for name, i in names.items() if name not in special}
        self._quick = tiktoken.Encoding("pair", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=b_path)

        self.size_a = max(names.values()) + 1
        self.bytes_a = [b""] * self.size_a
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        self.size_b = len(self.bytes_b)
        ids = {t: i for i, t in enumerate(self.bytes_b) if self._b.is_byte(i)}
        ids |= {t: i for i, t in enumerate(self.bytes_b) if not self._b.is_byte(i)}
        # For each id of a the id of b with the same bytes, or -1.
        self.same = np.array([ids.get(t, -1) if t else -1 for t in self.bytes_a])
        self.lengths = [np.array([len(t) for t in side]) for side in (self.bytes_a, self.bytes_b)]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids; none for an empty text or one whose bytes either side changes."""
        none = np.zeros(0, dtype=np.int32)
        if not text:
            return none, none
        led = " " + text
        if _LONG_BLANK.search(led):
            a = self._whole.encode(led, add_special_tokens=False).ids
        else:
            a = self._quick.encode_ordinary(led)
        b = self._b.encode(text, num_threads=1)
        raw = led.encode()
        kept = all(b"".join(map(t.__getitem__, x)) == raw for t, x in ((self.bytes_a, a), (self.bytes_b, b)))
        return (np.array(a, dtype=np.int32), np.array(b, dtype=np.int32)) if kept else (none, none)


@cache
def tokenizer_pair(a_path: str, b_path: str) -> TokenizerPair:
    """One for each process."""
    return TokenizerPair(a_path, b_path)


@dataclass(frozen=True)
class Links:
    """The groups and links of several texts.

    Of text i, ``counts[i]`` holds the numbers of tokens of either side, of groups and of links, and
    ``digests[i]`` the checksum of its groups.  ``text``, ``code`` and ``times`` tell how often a text links a
    pair of ids; a pair of the same bytes has its first id as code, any other ``size_a + a * size_b + b``.
    """

    counts: np.ndarray
    digests: list[str]
    text: np.ndarray
    code: np.ndarray
    times: np.ndarray


def _group_digests(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray,
                   ends: np.ndarray) -> list[str]:
    """The checksum of each text's groups, written as ids like ``1,2|3;4|5``."""
    written = np.empty(len(a) + len(b), dtype=object)
    n = int(in_a[-1]) + 1 if len(in_a) else 0
    before_a, before_b = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=n))]) for g in (in_a, in_b))
    for ids, group, place, stop in (
        (a, in_a, np.arange(len(a)) + before_b[in_a], "|"), (b, in_b, np.arange(len(b)) + before_a[in_b + 1], ";"),
    ):
        last = np.append(group[1:] != group[:-1], True)[: len(group)]
        size = max(pair.size_a, pair.size_b)
        written[place] = _written(size, stop)[ids + last * size]
    parts = written.tolist()
    starts = [0, *ends.tolist()]
    return [hashlib.sha256("".join(parts[i:j])[:-1].encode()).hexdigest() if j > i else ""
            for i, j in zip(starts, starts[1:], strict=False)]


@cache
def _written(size: int, stop: str) -> np.ndarray:
    """Every id with a comma, then every id with ``stop``."""
    return np.array([f"{i}{mark}" for mark in (",", stop) for i in range(size)], dtype=object)


def align(pair: TokenizerPair, texts: list[str | None]) -> Links:
    tokens = [pair.encode(t) for t in texts]
    n = np.array([[len(a), len(b)] for a, b in tokens], dtype=np.int64).reshape(-1, 2)
    a, b = (np.concatenate([t[side] for t in tokens]).astype(np.int64) for side in (0, 1))
    of_a, of_b = (np.repeat(np.arange(len(texts)), n[:, side]) for side in (0, 1))
    # A text's tokens have the same bytes on both sides, so places in the joined texts agree too.
    end_a, end_b = np.cumsum(pair.lengths[0][a]), np.cumsum(pair.lengths[1][b])
    ends = [np.zeros(int(end_a[-1]) + 1 if len(a) else 1, dtype=bool) for _ in range(2)]
    ends[0][end_a], ends[1][end_b] = True, True
    cut = ends[0] & ends[1]
    in_a, in_b = np.cumsum(cut[end_a]) - cut[end_a], np.cumsum(cut[end_b]) - cut[end_b]
    size_a, size_b = np.bincount(in_a), np.bincount(in_b)

    # Each token of a meets all tokens of b in its group.
    fan = size_b[in_a]
    left = np.repeat(np.arange(len(a)), fan)
    first = (np.cumsum(size_b) - size_b)[in_a]
    right = np.arange(len(left)) - np.repeat(np.cumsum(fan) - fan, fan) + np.repeat(first, fan)
    x, y, text = a[left], b[right], of_a[left]
    code = np.where(pair.same[x] == y, x, pair.size_a + x * pair.size_b + y)
    span = pair.size_a * (pair.size_b + 1)
    found, times = np.unique(text * span + code, return_counts=True)

    of_group = of_b[np.flatnonzero(np.append(in_b[1:] != in_b[:-1], True)[: len(in_b)])]
    groups = np.bincount(of_group, minlength=len(texts))
    links = np.bincount(text, minlength=len(texts))
    digests = _group_digests(pair, a, b, in_a, in_b, np.cumsum(n.sum(1)))
    return Links(np.column_stack([n, groups, links]), digests, found // span, found % span, times)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def _batch(schema: pa.Schema, n: int, **columns: pa.Array) -> pa.RecordBatch:
    """A batch in which the columns not given are null."""
    return pa.record_batch([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)


def _linked_texts(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """A row per text, one per block with the pairs of its texts, and a last one with the pairs of the same bytes.

    A text refers to a pair of the same bytes by its first id, and to any other by the vocabulary's size plus
    the pair's place in the block's row.
    """
    pair = tokenizer_pair(*paths)
    same = np.zeros(pair.size_a, dtype=np.int64)
    whole, schema = TaskContext.get().partitionId() << 32, None
    for i, part in enumerate(in_slices(batches, 1, _BLOCK_BYTES)):
        schema = schema or pa.schema([
            pa.field("key", part.column(0).type),
            *(pa.field(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
            pa.field("groups_sha256", pa.string()),
            *(pa.field(c, pa.list_(pa.int32())) for c in ("refs", "times")),
            pa.field("block", pa.int64()),
            *(pa.field(c, pa.list_(pa.int64())) for c in ("pairs", "docs")),
        ])
        found = align(pair, part.column(1).to_pylist())
        alike = found.code < pair.size_a
        same += np.bincount(found.code[alike], minlength=pair.size_a)
        pairs, at, docs = np.unique(found.code[~alike], return_inverse=True, return_counts=True)
        refs = found.code.copy()
        refs[~alike] = pair.size_a + at
        sizes = np.bincount(found.text, minlength=part.num_rows)
        counts = {c: pa.array(found.counts[:, j]) for j, c in enumerate(("n_a", "n_b", "n_groups", "n_links"))}
        yield _batch(
            schema, part.num_rows, key=part.column(0), groups_sha256=pa.array(found.digests, pa.string()),
            refs=_lists(refs, sizes, pa.int32()), times=_lists(found.times, sizes, pa.int32()),
            block=pa.array(np.full(part.num_rows, whole + i)), **counts,
        )
        yield _batch(schema, 1, block=pa.array([whole + i]), pairs=_lists(pairs, np.array([len(pairs)]), pa.int64()),
                     docs=_lists(docs, np.array([len(docs)]), pa.int64()))
    if schema:
        ids = np.flatnonzero(same)
        yield _batch(schema, 1, pairs=_lists(ids, np.array([len(ids)]), pa.int64()),
                     docs=_lists(same[ids], np.array([len(ids)]), pa.int64()))


def align_tokens(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each text under tokenizer a link to those under tokenizer b.

    ``a_path`` names a byte-level tokenizer file and ``b_path`` a sentence-piece model.  Returns for each row
    of ``docs`` (key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).  A pair's count is the number
    of rows that link it.  ``n_best`` counts the links whose pair no other pair of the same first id exceeds,
    and ``count_sum`` adds up the counts of all links.

    A text that is null or empty, or whose bytes a tokenizer changes, has no tokens: all numbers are 0 and the
    checksum is ''.  Repeated rows count each.  Other columns are not looked at.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    pair = tokenizer_pair(a_path, b_path)
    size_a, size_b = pair.size_a, pair.size_b
    path = run_dir(spark, "token_links")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows.mapInArrow(lambda b: _linked_texts(b, (a_path, b_path)), f"key {kind}, {_COLUMNS}").write.parquet(path)
    written = spark.read.parquet(path)

    held = written.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "p"))
    held = held.select("block", "at", F.col("p.pairs").alias("pair"), F.col("p.docs").alias("docs"))
    shared = held.where("block is not null")
    totals = shared.groupBy("pair").agg(F.sum("docs").alias("n")).checkpoint()
    # At most one number for each id of the vocabulary comes to the driver.
    same, top = np.zeros(size_a, dtype=np.int64), np.zeros(size_a, dtype=np.int64)
    for r in held.where("block is null").groupBy("pair").agg(F.sum("docs").alias("n")).collect():
        same[r.pair] = top[r.pair] = r.n
    first_id = F.floor((F.col("pair") - size_a) / size_b)
    for r in totals.groupBy(first_id.alias("a")).agg(F.max("n").alias("n")).collect():
        top[r.a] = max(top[r.a], r.n)

    def counted(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        count = np.concatenate([same, np.zeros(pairs.num_rows, dtype=np.int64)])
        best = np.concatenate([same == top, np.zeros(pairs.num_rows, dtype=bool)])
        at, n = (pairs.column(c).to_numpy() for c in ("at", "n"))
        count[size_a + at] = n
        best[size_a + at] = n == top[(pairs.column("pair").to_numpy() - size_a) // size_b]
        refs, times = (texts.column(c).combine_chunks() for c in ("refs", "times"))
        row = np.repeat(np.arange(len(refs)), np.diff(refs.offsets.to_numpy()))
        ref, t = refs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        sums = [np.zeros(len(refs), dtype=np.int64) for _ in range(2)]
        np.add.at(sums[0], row, t * best[ref])
        np.add.at(sums[1], row, t * count[ref])
        out = texts.select(["key", "n_a", "n_b", "n_groups", "n_links"])
        for name, column in (("n_best", sums[0]), ("count_sum", sums[1])):
            out = out.append_column(name, pa.array(column))
        return out.append_column("groups_sha256", texts.column("groups_sha256"))

    texts = written.where("refs is not null").drop("pairs", "docs").groupBy("block")
    known = shared.join(totals, "pair").select(F.col("block").alias("in_block"), "at", "pair", "n").groupBy("in_block")
    numbers = ", ".join(f"{c} long" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    found = texts.cogroup(known).applyInArrow(counted, f"key {kind}, {numbers}, groups_sha256 string")
    return found.withColumnRenamed("key", key)
