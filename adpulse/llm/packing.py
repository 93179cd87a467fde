"""Packing texts into training sequences of a fixed length, in order, with cuts where texts allow them.

A dynamic program runs over the places where a sequence may end: ends of
texts, and at a small penalty ends of sentences.  Its cost is the padding plus
the penalties.  The best sequence start for each end is the least value in a
sliding window, which a monotone queue yields in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from adpulse.llm.bpe import word_tokens
from adpulse.llm.words import in_slices

#: In tokens of padding: what it costs to end a sequence inside a text, and inside a sentence.
SENTENCE_CUT, HARD_CUT = 8, 64


def best_cuts(places: np.ndarray, penalty: np.ndarray, length: int) -> np.ndarray:
    """The places to cut at, from 0 to the last.

    ``places`` rise from 0 by ``length`` at most.  The cuts leave runs of
    ``length`` at most and minimise padding to ``length`` plus penalties.
    """
    at, cost = places.tolist(), penalty.tolist()
    before = [0] * len(at)
    queue = deque([(0, 0, 0)])  # (cost so far + place, place, index), the least cost first
    for j in range(1, len(at)):
        end = at[j]
        while end - queue[0][1] > length:
            queue.popleft()
        before[j] = queue[0][2]
        total = queue[0][0] + length + cost[j]  # the place's own share cancels out
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, end, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return places[cuts[::-1]]


def _allowed(ends: np.ndarray, sentences: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, penalties); stretches over ``length`` without an end get places every 1/8 of it."""
    places = np.union1d(np.concatenate([[0], ends]), sentences)
    gaps = np.flatnonzero(np.diff(places) > length)
    step = max(1, length // 8)
    hard = [np.arange(places[g] + step, places[g + 1], step) for g in gaps]
    places = np.union1d(places, np.concatenate([*hard, np.zeros(0, dtype=np.int64)]).astype(np.int64))
    penalty = np.full(len(places), HARD_CUT)
    penalty[np.searchsorted(places, sentences)] = SENTENCE_CUT
    penalty[np.searchsorted(places, ends)] = 0
    return places, penalty


def pack(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 1
) -> DataFrame:
    """(key, start, length, tokens, doc_tokens, sequence_id, offset): the pieces that fill the sequences.

    ``tokenizer`` is the path of a tokenizer file, the same for all tasks, of
    a tokenizer that drops white space.  Each text is followed by ``end_id``.
    ``tokens`` has a piece's ids as little-endian 32-bit numbers; the piece
    begins ``start`` ids into its text and ``offset`` ids into its sequence.
    Texts stay in the order of the input, whose partitions are packed each by
    itself, without a shuffle.  A null or empty text is only ``end_id``;
    repeated rows are packed each; other columns are not looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_tokens(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        for part in in_slices(batches, 1, 1 << 23):
            own = [words.ids(t or "") + end for t in part.column(1).to_pylist()]
            ids, sizes = np.frombuffer(b"".join(own), dtype="<u4"), np.array([len(x) // 4 for x in own])
            ends = np.cumsum(sizes)
            cuts = best_cuts(*_allowed(ends, np.flatnonzero(words.ends_sentence[ids]) + 1, length), length)
            starts = np.union1d(cuts[:-1], ends - sizes)
            lengths = np.diff(np.append(starts, len(ids)))
            doc = np.searchsorted(ends, starts, side="right")
            run_ = np.searchsorted(cuts, starts, side="right") - 1
            tokens = [ids[s : s + n].tobytes() for s, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
            yield pa.record_batch(
                [part.column(0).take(pa.array(doc)), pa.array(starts - (ends - sizes)[doc]), pa.array(lengths),
                 pa.array(tokens, pa.binary()), pa.array(sizes[doc]), pa.array(sequence + run_),
                 pa.array(starts - cuts[run_])],
                names=[key, "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(cuts) - 1

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )
