"""Words of whole Arrow columns as 64-bit hashes, without a Python step per word.

Words are runs of bytes of one class, on request with A to Z lower-cased, and are hashed
with a rolling polynomial, so equal words have equal hashes in every task.
UTF-8 bytes above 0x7F belong to every class, so no character is ever split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Everything but the blank, the tab and the line breaks.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, the letters A to Z in either case, and every character beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

_PLAIN = np.arange(1, 257, dtype=np.uint64)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _PLAIN + np.uint64(32), _PLAIN)
_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 16


@dataclass(frozen=True)
class Words:
    """``hashes`` of all words of a column; row i has those from ``bounds[i]`` to ``bounds[i + 1]``.

    ``starts`` and ``ends`` are the words' places in ``data``, the bytes of all rows, of which row i
    has those from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = (_powers(b, 2 * _SEGMENT) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _hashed(values: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per word: the sum of byte times power, shifted back to the word's own start."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + _SEGMENT, side="right")))
        n = int(ends[to - 1] - first)
        up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(b, n) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values[data[first : first + n]] * up[:n], out=sums[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all rows, row offsets into them); a null row is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(column: pa.Array, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
    """All words of a text column; ``word_bytes`` tells for each byte value if it belongs to words.

    With ``fold_case``, A to Z count as a to z.
    """
    data, offsets = text_bytes(column)
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = _hashed(_LOWER if fold_case else _PLAIN, data, starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def in_slices(batches: Iterator[pa.RecordBatch], text: int, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text (column number ``text``), so that
    temporary arrays stay small; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.diff(text_bytes(batch.column(text))[1]))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted; of fewer words, the whole sequence is the only one."""
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i : len(words) - width + 1 + i]
    return np.unique(mix(total))
