"""Which pairs of texts are a few edits apart, for whole Arrow columns.

Most pairs of unlike texts are told by their runs of three characters, of
which an edit takes or adds three at most.  For the others only what stands
between the common start and end of both texts is compared, a column of the
distance table at a time in the bits of one integer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from adpulse.llm.words import in_slices, mix

#: Groups of runs that are counted per pair.
_GROUPS = 2048
#: Pairs whose counts are held at a time.
_PAIRS = 512


def runs_of_three(codes: np.ndarray) -> np.ndarray:
    """A hash of the three code points from each place on, but for the last two."""
    codes = codes.astype(np.uint64)
    return mix(codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42))


def _counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(number of characters, number of runs in each group) per text."""
    joined = texts.to_pylist()
    chars = np.array([len(t) for t in joined], dtype=np.int64)
    codes = np.frombuffer("".join(joined).encode("utf-32-le"), dtype="<u4")
    if len(codes) < 3:
        return chars, np.zeros((len(chars), _GROUPS), dtype=np.int64)
    row = np.repeat(np.arange(len(chars)), chars)
    group = row[:-2] * _GROUPS + (runs_of_three(codes) & np.uint64(_GROUPS - 1)).astype(np.int64)
    inside = row[:-2] == row[2:]
    return chars, np.bincount(group[inside], minlength=len(chars) * _GROUPS).reshape(-1, _GROUPS)


def _common_start(x: str, y: str) -> int:
    low, high = 0, min(len(x), len(y))
    while low < high:
        middle = (low + high + 1) // 2
        if x[low:middle] == y[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_distance(x: str, y: str) -> int:
    """The number of characters to insert, delete or replace that turns ``x`` into ``y``."""
    start = _common_start(x, y)
    x, y = x[start:], y[start:]
    end = _common_start(x[::-1], y[::-1])
    x, y = sorted((x[: len(x) - end], y[: len(y) - end]), key=len)
    if not x:
        return len(y)
    at: dict[str, int] = {}
    for i, c in enumerate(x):
        at[c] = at.get(c, 0) | 1 << i
    # Bit i of ``more`` and ``less`` tells if the distance grows or falls from the first i characters of x to one more.
    every, last, found = (1 << len(x)) - 1, 1 << (len(x) - 1), len(x)
    more, less = every, 0
    for c in y:
        same = at.get(c, 0)
        level = same | less
        cross = (((same & more) + more) ^ more) | same
        up, down = less | (every & ~(cross | more)), more & cross
        if up & last:
            found += 1
        elif down & last:
            found -= 1
        up, down = (up << 1 | 1) & every, down << 1 & every
        more, less = down | (every & ~(level | up)), up & level
    return found


def close_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """(a, b) of the rows (a, b, x, y) whose texts are at most 100 - ``percent`` hundredths of the longer one apart."""
    for batch in batches:
        for part in in_slices((batch.slice(at, _PAIRS) for at in range(0, batch.num_rows, _PAIRS)), 2):
            (n, left), (m, right) = _counts(part.column(2)), _counts(part.column(3))
            most = np.maximum(n, m) * (100 - percent) // 100
            near = (np.abs(n - m) <= most) & (np.abs(left - right).sum(axis=1) <= 6 * most)
            rows = part.filter(pa.array(near))
            texts = zip(rows.column(2).to_pylist(), rows.column(3).to_pylist(), most[near], strict=True)
            yield rows.select([0, 1]).filter(pa.array([edit_distance(x, y) <= k for x, y, k in texts], pa.bool_()))
