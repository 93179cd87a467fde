"""Token counts from a finite-state compilation of a byte-level tokenizer.

The tokenizer cuts texts into pieces (a word with its blank, a run of digits,
...) and merges bytes within them.  The cutting is compiled into a
deterministic transducer over character classes whose transitions tell where
pieces begin; the transition out of a piece emits the piece's number of
tokens.  Texts are cut into chunks that run side by side: each chunk yields a
map from every state it may begin in to the state it ends in, and a parallel
prefix scan over these maps gives the state in which each chunk begins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from adpulse.llm.bpe import CACHE, as_letters, special_strings
from adpulse.llm.words import in_slices

#: Character classes.  The letters of 's 't 'm 'd, 're 've and 'll are told apart, as these are pieces.
END, BLANK, SPACE, APOSTROPHE, MARK, DIGIT, SHORT, R_OR_V, L, E, LETTER = range(11)
_LETTERS = {SHORT, R_OR_V, L, E, LETTER}
_BLANKS = {BLANK, SPACE}
#: What is open: nothing, a word, a number, marks, one blank, one other space, several spaces (ending in a
#: blank or another), an apostrophe, and an apostrophe with the first letter of 're or 've, or of 'll.
STATES = FRESH, WORD, NUMBER, MARKS, ONE_BLANK, ONE_SPACE, BLANKS, SPACES, QUOTE, QUOTE_RV, QUOTE_L = range(11)
#: A piece begins at this character, or at the one before.
HERE, BEFORE = 1, 2
_CHUNK = 256


def _begin(c: int) -> int:
    """The state after a piece's first character."""
    if c in _LETTERS:
        return WORD
    return {END: FRESH, BLANK: ONE_BLANK, SPACE: ONE_SPACE, APOSTROPHE: QUOTE, MARK: MARKS, DIGIT: NUMBER}[c]


def _step(state: int, c: int) -> tuple[int, int]:
    """(next state, where pieces begin) for a character of class ``c``."""
    run = WORD if c in _LETTERS else {DIGIT: NUMBER, MARK: MARKS, APOSTROPHE: MARKS}.get(c)
    if c == END:
        return FRESH, HERE | (BEFORE if state in (QUOTE_RV, QUOTE_L) else 0)
    if state in (WORD, NUMBER, MARKS) and run == state:
        return state, 0
    if state in (ONE_BLANK, ONE_SPACE, BLANKS, SPACES):
        if c in _BLANKS:
            return (BLANKS if c == BLANK else SPACES), 0
        before = BEFORE if state in (BLANKS, SPACES) else 0
        return (run, before) if state in (ONE_BLANK, BLANKS) else (_begin(c), before | HERE)
    if state == QUOTE:
        if c in (SHORT, R_OR_V, L):
            return {SHORT: FRESH, R_OR_V: QUOTE_RV, L: QUOTE_L}[c], 0
        if run == MARKS:
            return MARKS, 0
    if state in (QUOTE_RV, QUOTE_L):
        if c == (E if state == QUOTE_RV else L):
            return FRESH, 0
        return (WORD, BEFORE) if c in _LETTERS else (_begin(c), BEFORE | HERE)
    return _begin(c), HERE


_TABLE = np.array([[_step(s, c) for c in range(11)] for s in STATES], dtype=np.uint8)
_NEXT, _BEGINS = _TABLE[:, :, 0].astype(np.intp), _TABLE[:, :, 1]


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    every = "".join(chr(i) if not 0xD800 <= i < 0xE000 else "\0" for i in range(0x110000))
    out = np.full(len(every), MARK, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\p{White_Space}+", SPACE)):
        for m in regex.finditer(pattern, every):
            out[m.start() : m.end()] = kind
    for chars, kind in ((" ", BLANK), ("'", APOSTROPHE), ("stmd", SHORT), ("rv", R_OR_V), ("l", L), ("e", E)):
        out[[ord(c) for c in chars]] = kind
    return out


def _entry_states(maps: np.ndarray) -> np.ndarray:
    """The state in which each chunk begins, by a prefix scan that composes the chunks' state maps."""
    maps, reach = maps.copy(), 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    return np.concatenate([[FRESH], maps[:-1, FRESH]])


def piece_starts(classes: np.ndarray) -> np.ndarray:
    """Where pieces begin in a sequence of character classes; each END is a piece of its own."""
    n = len(classes)
    grid = np.full(-(-n // _CHUNK) * _CHUNK, END, dtype=np.intp)
    grid[:n] = classes
    columns = np.ascontiguousarray(grid.reshape(-1, _CHUNK).T)
    maps = np.tile(np.arange(len(STATES)), (columns.shape[1], 1))
    for column in columns:
        maps = _NEXT[maps, column[:, None]]
    state = _entry_states(maps)
    begins = np.empty(columns.shape, dtype=np.uint8)
    for i, column in enumerate(columns):
        begins[i] = _BEGINS[state, column]
        state = _NEXT[state, column]
    flat = begins.T.reshape(-1)[:n]
    found = (flat & HERE) > 0
    found[:-1] |= (flat[1:] & BEFORE) > 0
    return np.flatnonzero(found)


class TokenCounter:
    """Numbers of tokens of texts under a byte-level tokenizer file; special strings count as one token."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        special = special_strings(self._tokenizer)
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._emits: dict[str, int] = {}

    def _emitted(self, pieces: list[str]) -> list[int]:
        if len(self._emits) > CACHE:
            self._emits = {}
        emits, model = self._emits, self._tokenizer.model
        found = list(map(emits.get, pieces))
        for i, n in enumerate(found):
            if n is None:
                p = pieces[i]
                if p not in emits:
                    emits[p] = len(model.tokenize(as_letters(p)))
                found[i] = emits[p]
        return found

    def count(self, texts: list[str]) -> np.ndarray:
        parts = [self._special.split(t) if self._special else [t] for t in texts]
        joined = "".join(x + "\0" for p in parts for x in p)
        classes = _classes()[np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")]
        ends = np.cumsum([len(x) + 1 for p in parts for x in p])  # the texts may hold \0 themselves
        classes[ends - 1] = END
        starts = piece_starts(classes)
        stops = np.append(starts[1:], len(classes))
        real = classes[starts] != END
        starts, stops = starts[real], stops[real]
        emitted = self._emitted([joined[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)])
        sums = np.concatenate([[0], np.cumsum(emitted, dtype=np.int64)])
        segments = np.array([len(p) for p in parts])
        rows = np.concatenate([[0], ends[np.cumsum(segments) - 1]])
        return np.diff(sums[np.searchsorted(starts, rows)]) + segments - 1


@cache
def token_counter(path: str) -> TokenCounter:
    """One for each process, whose later tasks find most pieces known."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) for each row of ``docs``.

    ``tokenizer`` is the path of a byte-level tokenizer file, the same for all
    tasks.  A null text counts as empty: no bytes, no tokens.  Repeated rows
    count each; other columns are not looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for part in in_slices(batches, 1):
            texts = [t or "" for t in part.column(1).to_pylist()]
            sizes = [len(t.encode()) for t in texts]
            yield pa.record_batch(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(counter.count(texts), pa.int64())],
                names=[key, "n_bytes", "n_tokens"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_bytes long, n_tokens long")
