"""Quality rules: statistics of each text, and an isolation forest that finds texts with unusual ones.

Fixed rules reject texts that are too short or repeat themselves.  The other
texts pass through random trees, each of which splits the statistics of
sound labelled texts at random values.  A text that comes to stand alone
after few splits is an anomaly.  How few are too few is read from all
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import NOT_SPACE, Words, in_slices, mix, words_of

SYMBOLS = "#*$%&|<>"
RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares and means that the forest looks at; every text has them, an empty one as zeros.
FEATURES = ["word_length", "symbols", "capitals", "digits", "marks", "repeats", "distinct", "commonest"]
_SCHEMA = ", ".join(["key {key}", *(f"{c} long" for c in RULES), "features array<double>"])


def _byte_class(chars: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars.encode())] = True
    return out


_SYMBOL, _DIGIT, _MARK = _byte_class(SYMBOLS), _byte_class("0123456789"), _byte_class("!?.,;:")
_CAPITAL = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_IN_WORD_START = NOT_SPACE & ((np.arange(256) & 0xC0) != 0x80)  # one byte of each character of a word


def _repeated_words(words: np.ndarray) -> int:
    """How many words stand in a 3-word window that the text has twice or more."""
    if len(words) < 4:
        return 0
    three = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:])
    order = np.sort(three)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    found = np.isin(three, twice)
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[i : len(words) - 2 + i] |= found
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _distinct(words: np.ndarray) -> tuple[float, float]:
    """(distinct words, uses of the commonest), each as a share of the words that chance would give."""
    counts = np.unique(words, return_counts=True)[1]
    return len(counts) / len(words) ** 0.9, float(counts.max()) / len(words)


def _statistics(words: Words, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    def per_row(of: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(of[words.data], dtype=np.int64)])[offsets])

    rows, b, data = len(offsets) - 1, words.bounds, words.data
    stats = {"n_words": np.diff(b), "word_chars": per_row(_IN_WORD_START), "n_symbols": per_row(_SYMBOL)}
    stats["n_dup_lines"] = np.array([_repeated_lines(data[offsets[i] : offsets[i + 1]].tobytes()) for i in range(rows)])
    stats["n_repeat_words"] = np.array([_repeated_words(words.hashes[b[i] : b[i + 1]]) for i in range(rows)])
    n, chars = np.maximum(stats["n_words"], 1), np.maximum(stats["word_chars"], 1)
    spread = np.array([_distinct(words.hashes[b[i] : b[i + 1]]) if b[i + 1] > b[i] else (0, 0) for i in range(rows)])
    shares = [stats["word_chars"] / n, stats["n_symbols"] / n, per_row(_CAPITAL) / chars, per_row(_DIGIT) / chars,
              per_row(_MARK) / n, stats["n_repeat_words"] / n, *spread.reshape(rows, 2).T]
    return stats, np.column_stack(shares)


def rule_statistics(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, the counts of ``RULES``, features) per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 1):
            words = words_of(part.column(1), NOT_SPACE, fold_case=False)
            stats, features = _statistics(words, words.offsets)
            yield pa.record_batch(
                [part.column(0), *(pa.array(stats[c], pa.int64()) for c in RULES),
                 pa.array(list(features), pa.list_(pa.float64()))],
                names=["key", *RULES, "features"],
            )

    return docs.select(key, text).mapInArrow(run, _SCHEMA.format(key=docs.schema[key].dataType.simpleString()))


def _usual_path(n: np.ndarray) -> np.ndarray:
    """The mean path to a row in a random tree over n rows."""
    m = np.maximum(n, 2).astype(float)
    return np.where(n > 1, 2 * (np.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m, 0.0)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, a row each; node i has the children 2i + 1 and 2i + 2.

    ``feature`` is -1 at a leaf, where ``value`` is the path length.
    """

    feature: np.ndarray
    value: np.ndarray
    usual: float

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: near 1 for rows that few splits set apart."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, value in zip(self.feature, self.value, strict=True):
            at = np.zeros(len(rows), dtype=np.int64)
            while (inner := feature[at] >= 0).any():
                right = rows[every, feature[at]] >= value[at]
                at = np.where(inner, 2 * at + 1 + right, at)
            total += value[at]
        return 2.0 ** (-total / max(len(self.feature), 1) / self.usual)


def grow_forest(rows: np.ndarray, spread: np.ndarray, trees: int = 100, sample: int = 1024, seed: int = 7) -> Forest:
    """Trees over random samples of ``rows``, split at random values of random features.

    Splits may fall up to ``spread`` (a width for each feature) beside the
    rows, so that trees also set apart what lies off sound texts in a feature
    in which these are all alike.
    """
    rng = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
    usable = np.flatnonzero(spread > 0)
    feature = np.full((trees, 2 ** (depth + 1) - 1), -1)
    value = np.zeros(feature.shape)

    def split(tree: int, node: int, level: int, own: np.ndarray) -> None:
        if level == depth or len(own) < 2 or not len(usable):
            value[tree, node] = level + _usual_path(np.array(len(own)))
            return
        f = rng.choice(usable)
        column = own[:, f]
        feature[tree, node], value[tree, node] = f, rng.uniform(column.min() - spread[f], column.max() + spread[f])
        right = own[:, f] >= value[tree, node]
        split(tree, 2 * node + 1, level + 1, own[~right])
        split(tree, 2 * node + 2, level + 1, own[right])

    for t in range(trees):
        split(t, 0, 0, rows[rng.choice(len(rows), sample, replace=False)])
    return Forest(feature, value, float(_usual_path(np.array(max(sample, 2)))))


def _anomalies(stats: DataFrame, forest: Forest | None) -> DataFrame:
    """``stats`` without its features and with an anomaly score; null where there is no forest."""
    if forest is None:
        return stats.drop("features").withColumn("anomaly", F.lit(None).cast("double"))
    kept = [c for c in stats.columns if c != "features"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(forest.anomaly(rows))],
                                  names=[*kept, "anomaly"])

    schema = ", ".join(f"{c} {stats.schema[c].dataType.simpleString()}" for c in kept)
    return stats.mapInArrow(run, f"{schema}, anomaly double")


def _threshold(scored: DataFrame, known: DataFrame) -> float:
    """The score up to which texts pass: the best balance of sound texts kept (they count three times) and poor ones
    found.

    All labelled texts count; the driver gets their numbers by label and
    score in thousandths.
    """
    step = F.ceil(F.col("anomaly") * 1000)
    counts = scored.where("not base_failed").join(known, "key").groupBy(step.alias("step"), "good").count().collect()
    table = np.zeros((2, 1002))
    for at, good, n in counts:
        table[int(good), int(at)] += n
    passed = table.cumsum(1) / np.maximum(table.sum(1, keepdims=True), 1)
    balance = 3 * passed[1] - passed[0]
    return float(np.flatnonzero(balance >= balance.max() - 1e-9)[-1]) / 1000


def judge_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    min_words: int = 50, max_repeat_percent: int = 50, sample_rows: int = 4096,
) -> DataFrame:
    """(key, the counts of ``RULES``, base_failed, kept, anomaly) for each row of ``docs``.

    ``base_failed`` texts are too short or mostly repeat themselves.  Others
    are kept unless the isolation forest finds them unlike sound texts.
    ``labels`` has (key, ``label``: 1 sound, 0 poor); the forest grows from
    ``sample_rows`` sound texts at most, the threshold from all labelled ones.
    Without sound labelled texts, only the fixed rules decide.  A null or
    empty text has no words and fails; repeated rows are judged each alike;
    null labels and labels of unknown documents count for nothing.
    """
    stats = rule_statistics(docs, key, text)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    stats = stats.withColumn("base_failed", failed).checkpoint()
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), (F.col(label) == 1).alias("good"))
    labelled = stats.where("not base_failed").join(known, "key")
    sample = (
        labelled.where("good").select("features", F.xxhash64("key").alias("order"))
        .orderBy("order", "features").limit(sample_rows).collect()
    )
    forest = None
    if sample:
        spread = labelled.agg(*(F.stddev_pop(F.col("features")[i]) for i in range(len(FEATURES)))).first()
        forest = grow_forest(np.array([r.features for r in sample]), 0.6 * np.array(spread))
    scored = _anomalies(stats, forest).checkpoint()
    unusual = F.col("anomaly") > (_threshold(scored, known) if forest else 1.0)
    kept = ~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False))
    return scored.select(F.col("key").alias(key), *RULES, "base_failed", kept.alias("kept"), "anomaly")
