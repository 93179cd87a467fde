"""A one-sided membership filter of fixed size, to drop most rows of a large table before a shuffle.

Keys set one bit each in a table of 2^26 bits.  The table has 8 MB however
many keys there are, so it may go to every task; keys beyond its capacity
only make it let more rows pass, which the exact join behind it sorts out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import mix

SLOTS = 1 << 26
_PER_BITMAP = 32768


def _slots(keys: np.ndarray) -> np.ndarray:
    """Ids made of a shard number and a counter differ in few bits, so all bits of a key count."""
    return mix(keys.astype(np.uint64)) & np.uint64(SLOTS - 1)


def slot_filter(keys: DataFrame, key: str) -> Broadcast:
    """The filter of a column of integer keys; the driver gathers at most 2048 bitmaps of 4 KB."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(_slots(batch.column(0).to_numpy()).astype(np.int64))], names=["slot"])

    slot = F.col("slot") + 1  # the bitmap functions count from 1
    parts = (
        keys.where(F.col(key).isNotNull()).select(key).mapInArrow(run, "slot long")
        .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    table = np.zeros(SLOTS // 8, dtype=np.uint8)
    for bucket, bits in parts:
        at = (bucket - 1) * _PER_BITMAP // 8
        table[at : at + len(bits)] = np.frombuffer(bytes(bits), dtype=np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may have it; never false for one that it has."""
    slot = _slots(keys)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
