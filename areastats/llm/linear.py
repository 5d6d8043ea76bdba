"""Linear classifiers over hashed features, fitted on bounded samples of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.llm.words import map_batches, mix, slices, word_runs

#: Features are told apart by this many bits of their hash.
SLOT_BITS = 20
#: Bytes of text whose features are made at a time, and characters whose n-grams are, also within one text.
#: Each character takes part in several n-grams of 8 bytes and more.
SLICE_BYTES = 500_000
BLOCK = 250_000


@dataclass
class Rows:
    """Sparse rows: those of row ``i`` are ``slots[first[i]:first[i + 1]]``, each at most once and with value 1."""

    slots: np.ndarray
    first: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each row's slots."""
        return np.bincount(self.owners, weights[self.slots], len(self.first) - 1)

    def take(self, rows: np.ndarray) -> Rows:
        parts = [self.slots[self.first[i]:self.first[i + 1]] for i in rows]
        return Rows(np.concatenate([np.zeros(0, self.slots.dtype), *parts]), np.cumsum([0, *map(len, parts)]))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def distinct_rows(slots: np.ndarray, owners: np.ndarray, n: int) -> Rows:
    """Rows of the distinct slots of each owner."""
    return _rows(_distinct((owners.astype(np.int64) << 32) | slots.astype(np.int64)), n)


def _rows(both: np.ndarray, n: int) -> Rows:
    return Rows(both & 0xFFFFFFFF, np.searchsorted(both, np.arange(n + 1) << 32))


def character_ngrams(texts: pa.Array, sizes: tuple[int, ...], lower: bool, kept: np.ndarray | None = None) -> Rows:
    """Hashed n-grams of characters of each text, white space as it is; only ``kept`` slots (a mask) if given."""
    found = [f" {t.lower() if lower else t} ".encode("utf-32-le", "surrogatepass") if t else b"" for t in texts.to_pylist()]
    first = np.cumsum([0, *(len(f) // 4 for f in found)])
    letters = np.frombuffer(b"".join(found), np.uint32)
    parts = [np.zeros(0, np.int64)]
    for begin in range(0, len(letters), BLOCK):
        # Blocks overlap, so that each n-gram lies whole in one; those in two are made distinct below.
        names = letters[begin:begin + BLOCK + max(sizes) - 1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        borders = np.clip(first - begin, 0, len(names))
        for n in sizes:
            grams, at = word_runs(names, borders, n)
            slots = (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            if kept is not None:
                known = np.flatnonzero(kept[slots])
                slots, at = slots[known], at[known]
            parts.append(_distinct(((np.searchsorted(first, at + begin, "right") - 1) << 32) | slots))
    return _rows(_distinct(np.concatenate(parts)), len(found))


def ngram_table(texts: pa.Array, sizes: tuple[int, ...], lower: bool, slots: np.ndarray) -> np.ndarray:
    """Which of the ``slots`` are among the hashed n-grams of each text, as ``character_ngrams`` makes them."""
    found = [f" {t.lower() if lower else t} ".encode("utf-32-le", "surrogatepass") if t else b"" for t in texts.to_pylist()]
    first = np.cumsum([0, *(len(f) // 4 for f in found)])
    letters = np.frombuffer(b"".join(found), np.uint32)
    # The last column takes all other n-grams.
    column = np.full(2**SLOT_BITS, len(slots), np.int32)
    column[slots] = np.arange(len(slots))
    table = np.zeros((len(found), len(slots) + 1), bool)
    begins = np.arange(len(found)) * table.shape[1]
    for begin in range(0, len(letters), BLOCK):
        names = letters[begin:begin + BLOCK + max(sizes) - 1].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        borders = np.clip(first - begin, 0, len(names))
        row = np.repeat(begins, np.diff(borders))
        for n in sizes:
            grams, at = word_runs(names, borders, n)
            table.reshape(-1)[row[at] + column[(grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]] = True
    return table[:, :-1]


def hashed_words(words: list[str]) -> np.ndarray:
    """Slots of feature names."""
    return np.array([int(mix(np.frombuffer(w.encode().ljust(8 * (len(w.encode()) // 8 + 1), b"\0"), "<u8")).sum()
                         & np.uint64(2**SLOT_BITS - 1)) for w in words], np.int64)


def logistic(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def fit(rows: Rows, labels: np.ndarray, size: int, values: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows; ``values`` are the values of the slots (1 by default).

    Returns a weight for each slot, its value multiplied in, and the intercept.
    """
    used, slots = np.unique(rows.slots, return_inverse=True)
    values = np.ones(len(used)) if values is None else values[used]
    owners = rows.owners
    weights = np.zeros(size)
    weights[used], intercept = _descend(lambda w: np.bincount(owners, w[slots], len(labels)),
                                        lambda error: np.bincount(slots, error[owners], len(used)), values, labels, 100)
    return weights, intercept


def fit_table(table: np.ndarray, labels: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, float]:
    """The same for rows of a table (float32) that tells which features each row has."""
    return _descend(lambda w: table @ w.astype(np.float32), lambda error: error.astype(np.float32) @ table, values, labels, 60)


def _descend(sums: Callable[[np.ndarray], np.ndarray], totals: Callable[[np.ndarray], np.ndarray], values: np.ndarray,
             labels: np.ndarray, steps: int, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Full-batch Adam: ``sums`` adds up weights by row, ``totals`` the rows' errors by feature."""
    w, b, n = np.zeros(len(values)), 0.0, max(len(labels), 1)
    m, v, mb, vb = np.zeros(len(w)), np.zeros(len(w)), 0.0, 0.0
    for step in range(1, steps + 1):
        error = (logistic(sums(w * values) + b) - labels) / n
        g, gb = values * totals(error) + decay * w, error.sum()
        m, v, mb, vb = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g, 0.9 * mb + 0.1 * gb, 0.99 * vb + 0.01 * gb * gb
        near, far = 1 - 0.9**step, 1 - 0.99**step
        w -= 0.1 * (m / near) / (np.sqrt(v / far) + 1e-8)
        b -= 0.1 * (mb / near) / (np.sqrt(vb / far) + 1e-8)
    return w * values, float(b)


def calibrate(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights, the last for a constant, that turn columns of scores into log odds; by Newton's method with a small ridge."""
    x = np.column_stack([values, np.ones(len(labels))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = logistic(x @ w)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (labels - p) - w)
    return w


def strongest(texts: DataFrame, make: Callable[[pa.RecordBatch], Rows], label: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` slots that set the labels 0 and 1 apart most surely, and their naive Bayes log-count ratios.

    The ratio compares a slot's smoothed shares of the rows of either label.
    Rows are counted on the executors; only the chosen slots reach the driver.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones, zeros = np.zeros(2**SLOT_BITS, np.int64), np.zeros(2**SLOT_BITS, np.int64)
        for batch in slices(batches, most=SLICE_BYTES):
            rows = make(batch)
            positive = batch.column(label).to_numpy(zero_copy_only=False)[rows.owners] == 1
            ones += np.bincount(rows.slots[positive], minlength=len(ones))
            zeros += np.bincount(rows.slots[~positive], minlength=len(zeros))
        seen = np.flatnonzero(ones + zeros)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(ones[seen]), pa.array(zeros[seen])],
                                         ["slot", "ones", "zeros"])

    of_one, of_zero = texts.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    counts = map_batches(texts, run, "slot long, ones long, zeros long").groupBy("slot").agg(
        F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    ratio = F.log((F.col("ones") + 1) / (of_one + 2)) - F.log((F.col("zeros") + 1) / (of_zero + 2))
    surety = F.abs("ratio") / F.sqrt(1 / (F.col("ones") + 1) + 1 / (F.col("zeros") + 1))
    chosen = counts.where("ones + zeros > 1").withColumn("ratio", ratio).orderBy(surety.desc(), "slot").limit(most)
    chosen = chosen.select("slot", "ratio").toPandas()
    return chosen["slot"].to_numpy(np.int64), chosen["ratio"].to_numpy(float)


def sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """At most ``most`` rows, always the same ones, picked by the hash of ``key``."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)


def collect_rows(texts: DataFrame, make: Callable[[pa.RecordBatch], Rows], columns: list[str]) -> tuple[Rows, dict[str, np.ndarray]]:
    """Features of a bounded frame on the driver, with its other ``columns``; ``make`` runs on the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=SLICE_BYTES):
            rows = make(batch)
            packed = [rows.slots[a:b].astype("<i4").tobytes() for a, b in zip(rows.first, rows.first[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(packed, pa.binary())],
                                             [*columns, "slots"])

    found = map_batches(texts, run, texts.select(*columns).schema.add("slots", "binary"))
    table = found.toArrow().sort_by(columns[0])
    packed = [np.frombuffer(s, "<i4") for s in table["slots"].to_pylist()]
    rows = Rows(np.concatenate([np.zeros(0, np.int64), *packed]).astype(np.int64), np.cumsum([0, *map(len, packed)]))
    return rows, {c: table[c].to_numpy(zero_copy_only=False) for c in columns}
