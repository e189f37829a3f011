"""A membership filter, sized by its keys, over a column of 64-bit keys, for use inside Python tasks."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.words import mix

#: Bits for each key, which let about one other key in twenty through.
BITS_PER_KEY = 8
#: The least and greatest size of a filter: 4 and 128 MB. The greatest holds 134 million keys at the full rate.
LEAST_BITS, MOST_BITS = 1 << 25, 1 << 30
_SEEDS = (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179)


def _spots(keys: np.ndarray, size: int) -> list[np.ndarray]:
    return [mix(keys.astype(np.uint64) ^ np.uint64(seed)) & np.uint64(size - 1) for seed in _SEEDS]


def _bits(batches, size: int):
    import pyarrow as pa

    for batch in batches:
        if not len(batch):
            continue
        spots = np.unique(np.concatenate(_spots(np.asarray(batch.column(0)), size)))
        at, first = np.unique(spots >> np.uint64(6), return_index=True)
        words = np.bitwise_or.reduceat(np.uint64(1) << (spots & np.uint64(63)), first)
        yield pa.RecordBatch.from_arrays([pa.array(at.view(np.int64)), pa.array(words.view(np.int64))], ["at", "bits"])


def filter_size(n_keys: int, least: int = LEAST_BITS, most: int = MOST_BITS) -> int:
    """Bits, a power of two, for so many keys."""
    return min(most, max(least, 1 << (n_keys * BITS_PER_KEY - 1).bit_length() if n_keys else 0))


def member_filter(keys: DataFrame, least: int = LEAST_BITS, most: int = MOST_BITS) -> Broadcast:
    """Broadcast a filter that holds every value of the one long column of ``keys``, a stored table.

    It also lets other values through, so an exact join must follow: about one in
    twenty, whatever the number of keys, until the filter has ``most`` bits, and
    more beyond that. ``keys`` is read twice, to count it and to fill the filter.
    """
    size = filter_size(keys.count(), least, most)
    found = keys.mapInArrow(partial(_bits, size=size), "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    words = np.zeros(size // 64, np.int64)
    for batch in found.toArrow().to_batches():
        words[np.asarray(batch.column(0))] = np.asarray(batch.column(1))
    return keys.sparkSession.sparkContext.broadcast(words)


def maybe_members(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter lets through."""
    found = np.ones(len(keys), bool)
    for spot in _spots(keys, 64 * len(words)):
        found &= (words[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63)).astype(np.int64)) & 1 == 1
    return found
