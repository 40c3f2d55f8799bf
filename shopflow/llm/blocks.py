"""Texts as flat byte arrays: bounded blocks of an Arrow stream, and their words.

A block is a slice of an Arrow batch whose texts hold at most ``BLOCK_BYTES``
together (a longer text is a block of its own), so a task's memory follows the
longest text and not the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 512 << 10
# What Python workers get at a time, and the session's setting for it.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
# Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session hands Python workers a few megabytes at a time from now on.

    Spark's own limit is 10,000 rows or 64 MB, of which the executor and each worker hold
    several copies and keep the memory afterwards. A limit that the session has stays.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return docs


def text_blocks(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut the batches into slices holding at most ``max_bytes`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, bytes)`` of a text column; a null text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte; ``A``-``Z`` count as ``a``-``z``."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


def _new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


_usual_powers = lru_cache(maxsize=1)(_new_powers)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64. Those for a block of usual size
    are kept; a longer text's are not, for idle workers would hold on to them."""
    return _usual_powers(BLOCK_BYTES + 1) if size <= BLOCK_BYTES else _new_powers(size + 1)


def hashed_words(offsets: np.ndarray, data: np.ndarray, separators: bytes = WHITE_SPACE
                 ) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and each word's text number.

    A word is a run of bytes that are not separators, within one text, with
    ASCII letters in lower case. Different words collide with a chance of
    about 2**-64 per pair.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values()[data] * powers[:len(data)], out=sums[1:])
    words = mixed((sums[stops] - sums[starts]) * inverse[starts]
                  + (stops - starts).astype(np.uint64))
    return words, np.searchsorted(offsets, starts, "right") - 1
