"""A toxicity score learned from labelled documents by boosted trees over a few dense measures.

The lexicon is learned too: it holds the beginnings of words that toxic texts
have far more often than others, in any language.  The measures of a text are
how densely such words stand in it, how often close to "you", and its shares
of capitals, of marks and of disguised words such as "l0ser" or "looooser".
Scores of the trees are calibrated on labelled texts that the trees don't know.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import ALPHANUMERIC, Words, in_slices, shingles, words_of

#: Words that address the reader, in English, German, French and Spanish.
ADDRESSING = (
    "you your yours yourself u ur du dich dir dein deine deiner euch euer ihr tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
)
#: Letters written as other characters.
_DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_WORD = ALPHANUMERIC | np.isin(np.arange(256), list(b"@$*"))
_PLAIN = np.arange(256, dtype=np.uint64)
_PLAIN[65:91] += np.uint64(32)
for _sign, _letter in _DISGUISES.items():
    _PLAIN[ord(_sign)] = ord(_letter)
_UPPER, _LOWER = ((np.arange(256) >= a) & (np.arange(256) < a + 26) for a in (65, 97))
_SIGN = np.isin(np.arange(256), list(b"0123456789@$*"))
#: A word's terms are its first 4, 5, 6 and 8 bytes, each as one number; a shorter word is its own term.
_BEGINNINGS = (4, 5, 6, 8)
_FOLDS = 4
_NEAR = 5


def terms(words: Words) -> np.ndarray:
    """A column per length in _BEGINNINGS with each word's term, in lower case and without disguises."""
    code, out = np.zeros(len(words.starts), dtype=np.uint64), []
    for i in range(max(_BEGINNINGS)):
        at = words.starts + i
        inside = at < words.ends
        byte = _PLAIN[words.data[np.where(inside, at, words.starts)]]
        code |= np.where(inside, byte, np.uint64(0)) << np.uint64(8 * i)
        if i + 1 in _BEGINNINGS:
            out.append(code.copy())
    return np.column_stack(out).view(np.int64)


@functools.cache
def _addressing() -> np.ndarray:
    return np.unique(terms(words_of(pa.array([ADDRESSING]), _WORD))[:, -1])


@dataclass(frozen=True)
class Lexicon:
    """Sorted terms with a row of weights each: one for texts of each fold, learned from the others, and one
    for all other texts."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, found: np.ndarray, column: np.ndarray) -> np.ndarray:
        """The greatest weight of each word's terms, or 0."""
        if not len(self.terms):
            return np.zeros(len(found))
        at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        return np.where(self.terms[at] == found, self.weights[at, column[:, None]], 0).max(axis=1, initial=0)


def measures(texts: pa.Array, lexicon: Lexicon, fold: np.ndarray) -> np.ndarray:
    """A row of measures for each text; ``fold`` names the text's column of the lexicon's weights."""
    words = words_of(texts, _WORD)
    n, rows = np.diff(words.bounds), len(texts)
    row = np.repeat(np.arange(rows), n)
    some, size = np.maximum(n, 1), np.maximum(np.diff(words.offsets), 1)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights=values, minlength=rows)

    found = terms(words)
    weight = lexicon.weigh(found, fold[row])
    hit = weight > 0
    strongest = np.zeros(rows)
    np.maximum.at(strongest, row, weight)
    you = np.concatenate([[0], np.cumsum(np.isin(found[:, -1], _addressing()))])
    at = np.arange(len(row))
    addressed = you[np.minimum(at + _NEAR + 1, words.bounds[row + 1])] > you[np.maximum(at - _NEAR, words.bounds[row])]

    def in_words(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[words.ends] - sums[words.starts]

    def in_texts(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(sums[words.offsets])

    data = words.data
    small, large = _LOWER[data], _UPPER[data]
    letters, signs = in_words(small | large), in_words(_SIGN[data])
    length = words.ends - words.starts
    again = np.zeros(len(data), dtype=bool)
    again[2:] = (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & (small | large)[2:]
    marks = [data == ord("!"), data == ord("?")]
    return np.column_stack([
        per_text(hit) / some, np.log1p(per_text(hit)), per_text(weight) / some, strongest,
        per_text(hit & addressed) / some, np.log1p(per_text(hit & addressed)),
        in_texts(large) / np.maximum(in_texts(small | large), 1), per_text((in_words(large) == length) & (length > 1)) / some,
        *(in_texts(m) / size for m in marks), in_texts(_SIGN[data]) / size,
        per_text((letters > 0) & (signs > 0)) / some, per_text(in_words(again) > 0) / some,
    ])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """With the smallest hash of three neighbouring words, which copies of a text have in common."""
    for part in in_slices(batches, 2):
        words = words_of(part.column(2), _WORD)
        least = [int(shingles(words.hashes[a:b], 3)[0]) >> 1 if b > a else 0
                 for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
        yield pa.record_batch([*part.columns, pa.array(least, pa.int64())], names=["label", "fold", "text", "signature"])


def _sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, usable: Column, rows: int) -> DataFrame:
    """(label, fold, text) of at most ``rows`` labelled texts, taken in the order of a hash of their keys.

    One of several copies stays, as all words of a much copied text would seem to be toxic.
    """
    known = labels.where(F.col(label).isin(0, 1) & usable).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("label"), F.xxhash64(key).alias("_rank")
    )
    fold = F.pmod(F.shiftright("_rank", 7), F.lit(_FOLDS)).cast("int").alias("fold")
    known = known.orderBy("_rank", "_key", "label").limit(rows)
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(known, "_key").select("label", fold, "text")
    signed = texts.mapInArrow(_signed, "label int, fold int, text string, signature long")
    one = signed.groupBy("label", "signature").agg(F.min(F.struct("fold", "text")).alias("one"))
    return one.select("label", "one.fold", "one.text")


def learn_lexicon(sample: DataFrame, least_share: float, least_lift: float, size: int) -> Lexicon:
    """Terms that a ``least_share`` of toxic texts has, two at least, and ``least_lift`` times as often as other texts.

    Of more than ``size`` such terms, those of most toxic texts are taken.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many texts of each label and fold have a term."""
        for part in in_slices(batches, 2):
            words = words_of(part.column(2), _WORD)
            row = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
            every, place = np.unique(terms(words), return_inverse=True)
            own = np.unique(row[:, None] * max(len(every), 1) + place.reshape(-1, len(_BEGINNINGS)))
            at, of = own % max(len(every), 1), own // max(len(every), 1)
            group = part.column(0).to_numpy()[of] * _FOLDS + part.column(1).to_numpy()[of]
            held, n = np.unique(at * 2 * _FOLDS + group, return_counts=True)
            yield pa.record_batch([pa.array(every[held // (2 * _FOLDS)]), pa.array(held % (2 * _FOLDS)), pa.array(n)],
                                  names=["term", "group", "n"])

    groups = range(2 * _FOLDS)
    totals = np.zeros(2 * _FOLDS)
    for r in sample.groupBy((F.col("label") * _FOLDS + F.col("fold")).alias("group")).count().collect():
        totals[r.group] = r["count"]
    least_texts = max(2, least_share * float(totals[_FOLDS:].sum()))
    by_group = sample.mapInArrow(counted, "term long, group long, n long").groupBy("term").agg(
        *(F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0)).alias(f"g{g}") for g in groups)
    )
    clean, toxic = (functools.reduce(lambda a, b: a + b, (F.col(f"g{g}") for g in groups[i : i + _FOLDS])) for i in (0, _FOLDS))
    known = by_group.where(toxic >= least_texts).where(toxic * float(totals[:_FOLDS].sum()) >= least_lift * (clean + 1) * float(totals[_FOLDS:].sum()))
    rows = sorted(tuple(r) for r in known.orderBy(toxic.desc(), "term").limit(size).collect())
    counts = np.array([r[1:] for r in rows], dtype=float).reshape(-1, 2, _FOLDS)
    weights = []
    for left_out in range(_FOLDS + 1):
        kept = [f for f in range(_FOLDS) if f != left_out]
        n, all_n = counts[:, :, kept].sum(2), totals.reshape(2, _FOLDS)[:, kept].sum(1)
        lift = (n[:, 1] + 0.5) / (all_n[1] + 1) / ((n[:, 0] + 0.5) / (all_n[0] + 1))
        weights.append(np.where((n[:, 1] >= least_texts * len(kept) / _FOLDS) & (lift >= least_lift), np.log(lift), 0))
    return Lexicon(np.array([r[0] for r in rows], dtype=np.int64), np.column_stack(weights))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    usable: Column | None = None, sample_rows: int = 8000, least_share: float = 0.01, least_lift: float = 5.0,
    lexicon_size: int = 4000,
) -> DataFrame:
    """(key, score) for each row of ``docs``: how likely a text is to have the label 1.

    The lexicon, the trees and the calibration learn from ``sample_rows`` labelled texts at most, of those labels
    that ``usable`` admits.  Without texts of both labels every score is 0.5.  Whole texts are scored; a null
    text counts as empty; repeated rows get equal scores.  Other columns are not looked at.
    """
    sample = _sample(docs, labels, key, text, label, F.lit(True) if usable is None else usable, sample_rows).checkpoint()
    lexicon = learn_lexicon(sample, least_share, least_lift, lexicon_size)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 2):
            found = measures(part.column(2), lexicon, part.column(1).to_numpy())
            yield pa.record_batch([part.column(0), part.column(1), pa.array(list(found), pa.list_(pa.float64()))],
                                  names=["label", "fold", "measures"])

    def every(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 1):
            found = measures(part.column(1), lexicon, np.full(part.num_rows, _FOLDS))
            yield pa.record_batch([part.column(0), pa.array(list(found), pa.list_(pa.float64()))], names=["key", "measures"])

    learned = sample.mapInArrow(known, "label int, fold int, measures array<double>").select(
        "label", "fold", array_to_vector("measures").alias("features")
    ).checkpoint()
    trained, rest = learned.where("fold > 0"), learned.where("fold = 0")
    kind = docs.schema[key].dataType.simpleString()
    if any(part.select("label").distinct().count() < 2 for part in (trained, rest)):
        return docs.select(F.col(key), F.lit(0.5).alias("score"))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(trained)
    raw = vector_to_array("probability")[1].alias("raw_score")
    steps = IsotonicRegression(featuresCol="raw_score", predictionCol="calibrated").fit(trees.transform(rest).select("label", raw))
    rows = docs.select(key, text).mapInArrow(every, f"key {kind}, measures array<double>")
    scored = trees.transform(rows.select("key", array_to_vector("measures").alias("features"))).select("key", raw)
    # A hundredth of the trees' own score keeps texts in order that the calibration holds for equal.
    score = 0.99 * F.col("calibrated") + 0.01 * F.col("raw_score")
    return steps.transform(scored).select(F.col("key").alias(key), score.alias("score"))
