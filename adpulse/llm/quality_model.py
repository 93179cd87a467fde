"""A quality score learned from labelled documents by attention over their passages.

A text is a bag of passages.  Each passage is encoded from its mix of
characters and its repetition, a gated attention network weighs the passages,
and the weighted sum is scored.  Only whole texts have labels, so the network
learns by itself which passages give a text away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import NOT_SPACE, Words, in_slices, words_of

PASSAGE_WORDS = 100
_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?",
           "#*$%&", "|<>", "\"'()-"]
_KIND = np.full(256, len(_GROUPS), dtype=np.int64)  # the last kinds: other ASCII, and parts of other characters
for _i, _chars in enumerate(_GROUPS):
    _KIND[list(_chars.encode())] = _i
_KIND[128:] = len(_GROUPS) + 1
_KINDS = len(_GROUPS) + 2
#: Pairs of neighbouring kinds of characters, then length, word length, distinct words and words said twice in a row.
WIDTH = _KINDS**2 + 4


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(a vector per passage, the number of passages of each row); a row without words has an empty one."""
    n = np.diff(words.bounds)
    each = np.maximum(-(-n // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(each)])
    total = int(first[-1])
    row = np.repeat(np.arange(len(n)), n)
    of_word = first[row] + (np.arange(len(row)) - words.bounds[row]) // PASSAGE_WORDS
    of_byte = np.zeros(len(words.data), dtype=np.int64)
    change = np.diff(of_word, prepend=0)
    of_byte[words.starts] = change
    of_byte = np.cumsum(of_byte)
    kind = _KIND[words.data]
    pairs = np.bincount(of_byte[1:] * _KINDS**2 + kind[:-1] * _KINDS + kind[1:], minlength=total * _KINDS**2)
    pairs = pairs.reshape(total, -1).astype(np.float32)
    count = np.bincount(of_word, minlength=total)
    some = np.maximum(count, 1)
    size = np.bincount(of_word, weights=words.ends - words.starts, minlength=total)
    order = np.lexsort((words.hashes, of_word))
    h, p = words.hashes[order], of_word[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (p[1:] != p[:-1])
    again = np.zeros(len(of_word), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of_word[1:] == of_word[:-1])
    rest = [np.log1p(count) / 5, size / some / 10, np.bincount(p, weights=new, minlength=total) / some,
            np.bincount(of_word, weights=again, minlength=total) / some]
    pairs = np.sqrt(pairs / np.maximum(pairs.sum(1, keepdims=True), 1))
    return np.column_stack([pairs, *rest]).astype(np.float32), each


@dataclass
class AttentionModel:
    """Weights by name: an encoder (e, b), gated attention (v, u, w) and a scorer (c, d)."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        m, starts = self.weights, np.concatenate([[0], np.cumsum(sizes)[:-1]])
        h = np.tanh(x @ m["e"] + m["b"])
        t, g = np.tanh(h @ m["v"]), 1 / (1 + np.exp(-h @ m["u"]))
        raw = (t * g) @ m["w"]
        a = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ m["c"] + m["d"])))}

    def gradients(self, x: np.ndarray, sizes: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        m, f = self.weights, self.forward(x, sizes)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        out = (f["p"] - y) / len(y)
        dz = np.repeat(out[:, None] * m["c"], sizes, axis=0)
        da = (dz * f["h"]).sum(1)
        draw = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, starts), sizes))
        dt = draw[:, None] * m["w"] * f["g"] * (1 - f["t"] ** 2)
        dg = draw[:, None] * m["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ m["v"].T + dg @ m["u"].T) * (1 - f["h"] ** 2)
        return {"e": x.T @ dh, "b": dh.sum(0), "v": f["h"].T @ dt, "u": f["h"].T @ dg, "w": (f["t"] * f["g"]).T @ draw,
                "c": f["z"].T @ out, "d": out.sum(keepdims=True)}


def fit(bags: list[np.ndarray], y: np.ndarray, hidden: int = 24, epochs: int = 30, seed: int = 5) -> AttentionModel:
    """Trained by Adam on batches of 64 texts."""
    rng = np.random.default_rng(seed)
    shapes = {"e": (WIDTH, hidden), "b": (hidden,), "v": (hidden, hidden), "u": (hidden, hidden), "w": (hidden,),
              "c": (hidden,), "d": (1,)}
    model = AttentionModel({k: rng.normal(0, 1 / np.sqrt(s[0]), s) * (k not in "bd") for k, s in shapes.items()})
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), 64):
            own = order[i : i + 64]
            step += 1
            found = model.gradients(np.concatenate([bags[j] for j in own]), np.array([len(bags[j]) for j in own]), y[own])
            for k, g in found.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                rate = 0.003 / (1 - 0.9**step) / np.sqrt(second[k] / (1 - 0.999**step) + 1e-12)
                model.weights[k] -= rate * first[k]
    return model


def _bags(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for part in in_slices(batches, text):
        yield part, *passages(words_of(part.column(text), NOT_SPACE))


def train(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, usable: Column, sample_rows: int
) -> AttentionModel | None:
    """A model of at most ``sample_rows`` labelled texts, taken in the order of a hash of their keys."""
    known = (
        labels.where(F.col(label).isin(0, 1) & usable).select(F.col(key).alias("_key"), F.col(label).alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key").limit(sample_rows)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x, sizes in _bags(batches, 1):
            bags = [b.tobytes() for b in np.split(x, np.cumsum(sizes)[:-1])]
            yield pa.record_batch([part.column(0).cast(pa.int32()), pa.array(bags)], names=["label", "bag"])

    rows = (
        docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(known, "_key")
        .select("_label", "_text").mapInArrow(run, "label int, bag binary").collect()
    )
    if len({r.label for r in rows}) < 2:
        return None
    rows.sort(key=lambda r: (r.label, bytes(r.bag)))  # the same model whatever the order of tasks
    return fit([np.frombuffer(r.bag, dtype=np.float32).reshape(-1, WIDTH) for r in rows],
               np.array([r.label for r in rows], dtype=float))


def score_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    usable: Column | None = None, sample_rows: int = 4000,
) -> DataFrame:
    """(key, score) for each row of ``docs``: how likely a text is to have the label 1.

    The model learns from ``sample_rows`` labelled texts at most, of those
    labels that ``usable`` admits.  Without texts of both labels every score
    is 0.5.  Whole texts are scored; a null text is empty and gets the score
    of an empty passage; repeated rows get equal scores.
    """
    model = train(docs, labels, key, text, label, F.lit(True) if usable is None else usable, sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x, sizes in _bags(batches, 1):
            score = model.forward(x, sizes)["p"] if model else np.full(part.num_rows, 0.5)
            yield pa.record_batch([part.column(0), pa.array(score, pa.float64())], names=[key, "score"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
