"""Words of whole Arrow batches, found and hashed on their raw UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All of these are single bytes in UTF-8 and never
part of another character, so a batch of texts is one byte array to numpy and
no text becomes a Python string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Texts are handled in slices of about this many bytes (a longer text is a
# slice of its own), which bounds a worker's memory whatever a batch holds.
SLICE_BYTES = 1 << 19
# What Spark hands to a Python worker at a time, a row at least.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# An odd multiplier has an inverse modulo 2**64, so the hash of a span follows
# from running sums over the whole array.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)
_powers: dict[int, np.ndarray] = {}


def limit_batches(spark: SparkSession) -> None:
    """Have Python workers take at most BATCH_BYTES at a time: both sides hold a whole batch of texts.

    The limit is read when a result is computed, so it stays set on the
    session; a lower one is kept.
    """
    if not 0 < int(spark.conf.get(_BATCH_SETTING).rstrip("b")) <= BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def map_texts(frame: DataFrame, function: Callable, schema: str | T.StructType) -> DataFrame:
    """``frame.mapInArrow`` with batches of limited size."""
    limit_batches(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose ``column`` holds at most ``max_bytes``, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop
    # A worker lives on after its task: what it needed once goes back to the machine.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins, with the end; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """``starts`` and ``ends`` of the words in ``data``; text i has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A hash of each word, found for one slice of the bytes at a time."""
        result, low = np.zeros(len(self.starts), np.uint64), 0
        while low < len(result):
            begin = self.starts[low]
            high = max(low + 1, int(np.searchsorted(self.ends, begin + SLICE_BYTES, "right")))
            result[low:high] = span_hashes(self.data[begin:self.ends[high - 1]], self.starts[low:high] - begin, self.ends[low:high] - begin)
            low = high
        return result


def find_words(texts: pa.Array, lower_ascii: bool = False) -> Words:
    data, offsets = text_bytes(texts)
    if lower_ascii:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each ``n`` consecutive values, by joining spans of doubling length."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    size, done = len(hashes) - n + 1, 0
    result = np.zeros(size, np.uint64)
    span, width = hashes, 1
    while True:
        if n & width:
            result = result * _power(width) + span[done:done + size]
            done += width
        if done == n:
            return mix(result)
        span = span[:-width] * _power(width) + span[width:]
        width *= 2


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_WORD_BASE), n, 1 << 64))


def window_starts(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of each window of ``n`` words that lies in one text, and how many each text has."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    return spans(first[:-1], counts), counts


def spans(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begin[i]``, ``begin[i] + 1``, ... with ``counts[i]`` numbers for each i."""
    before = np.cumsum(counts) - counts
    return np.repeat(begin - before, counts) + np.arange(int(counts.sum()))
