"""Words of Arrow text columns as numpy arrays, each named by a 64-bit hash of its bytes.

A word is a run of bytes other than space and the control characters tab to
carriage return. Names depend on the word alone, so every task of a job gives
a word the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from areastats.session import ship_package

#: Bytes of text worked on at a time; a single longer text is worked on whole.
SLICE_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE_VALUES = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)
_BASE = _PLACE_VALUES[0]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    """The words of some texts, one after another.

    ``data`` holds the bytes of the texts, ``starts`` and ``ends`` the place of
    each word there, and the words of text ``i`` are those from ``first[i]`` up
    to ``first[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    names: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Names of all runs of ``n`` words within one text, and the index of each run's first word."""
        return word_runs(self.names, self.first, n)


def word_runs(names: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all runs of ``n`` consecutive names within one text, and where each begins."""
    count = max(len(names) - n + 1, 0)
    total = np.full(count, n, np.uint64)
    for k in range(n):
        total += names[k:k + count] * _PLACE_VALUES[k]
    inside = np.ones(count, bool)
    for k in range(1, n):
        # A run may not begin in the last words before the next text.
        last = first[1:-1] - k
        inside[last[(last >= 0) & (last < count)]] = False
    at = np.flatnonzero(inside)
    return mix(total[at]), at


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """All words of the texts; ``lower`` turns A to Z into small letters first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # Two texts that touch without white space between them are still two.
    border = offsets[1:-1]
    border = border[(border > 0) & (border < len(data))]
    border = border[inside[border] & inside[border + 1]]
    begins[border] = True
    stops[border] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    first = np.searchsorted(starts, offsets)
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:-1], out=sums[1:])
    # The same word further on has the same sum times a power; both are brought to the last place.
    names = (sums[ends] - sums[starts]) * powers[len(data) - starts]
    return Words(data, starts, ends, first, mix(names * _inverse_power(len(data))))


def _inverse_power(n: int) -> np.uint64:
    """The number that undoes multiplying by the n-th power of the base."""
    return np.uint64(pow(int(_BASE), -n, 2**64))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def map_batches(frame: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` with this package at hand on every executor."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(run, schema)
