"""Compression of vectors to four bytes by product quantization in whole numbers.

Every step is exact, so the codes do not depend on how the vectors are spread
over tasks. Products of whole numbers come from floating-point matrix products:
numbers are split into limbs so short that no sum of products reaches 2**53.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.words import map_batches
from areastats.session import run_folder

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are whole multiples of one in this many.
SCALE = 1024
#: Vectors worked on at a time.
BLOCK = 16_384


def _limbs(numbers: np.ndarray, bits: int) -> list[np.ndarray]:
    """Digits of the numbers to the base 2**bits, lowest first; the highest one carries the sign."""
    found = []
    while len(numbers) and (numbers.min() < -(1 << bits) or numbers.max() >= 1 << bits):
        found.append((numbers & ((1 << bits) - 1)).astype(np.float64))
        numbers = numbers >> bits
    return [*found, numbers.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of all rows of ``a`` with all rows of ``b`` (int64), exact if they fit in 64 bits."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            if (i + j) * bits < 64:
                total += (x @ y.T).astype(np.int64) << ((i + j) * bits)
    return total


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each part, the lowest one of equals, and its squared distance."""
    distances = (entries * entries).sum(axis=1) - 2 * exact_products(parts, entries)
    index = distances.argmin(axis=1)
    return index, distances[np.arange(len(parts)), index] + (parts * parts).sum(axis=1)


def _whole_vectors(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of ``width`` components, and their components as whole numbers."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    first = np.cumsum([0, *sizes])
    bad = np.cumsum([0, *~np.isfinite(values)])
    at = np.flatnonzero((sizes == width) & (sizes > 0) & (bad[first[1:]] == bad[first[:-1]]))
    found = np.floor(values[first[at][:, None] + np.arange(width)] * SCALE)
    if found.size and 4 * width * float(np.abs(found).max()) ** 2 >= 2**63:
        raise ValueError("the squared distances of these vectors would not fit in 64 bits")
    return at, found.astype(np.int64)


def _first_vectors(vectors: DataFrame) -> np.ndarray:
    """The usable vectors of the smallest vec_ids, as many as a codebook has entries."""
    width = vectors.where(F.size("embedding") > 0).agg(F.min_by(F.size("embedding"), F.struct(F.col("vec_id").isNull(), "vec_id"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = _whole_vectors(batch.column("embedding"), width)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(at)), pa.array(list(rows), pa.list_(pa.int64()))],
                                             ["vec_id", "whole"])

    found = map_batches(vectors.select("vec_id", "embedding"), run, "vec_id long, whole array<long>")
    rows = found.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(ENTRIES).collect()
    return np.array([r.whole for r in rows], np.int64).reshape(len(rows), width)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Usable rows of the batches, and their vectors cut into parts: row, part, component."""
    for large in batches:
        for begin in range(0, len(large), BLOCK):
            batch = large.slice(begin, BLOCK)
            at, rows = _whole_vectors(batch.column("embedding"), width)
            if len(at):
                yield batch.take(pa.array(at)), rows.reshape(len(at), PARTS, width // PARTS)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry replaced by the mean of the parts nearest to it, rounded down."""
    _, entries, size = codebooks.shape
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last component counts the parts.
        sums = np.zeros((PARTS, entries, size + 1), np.int64)
        for _, parts in _blocks(batches, PARTS * size):
            for p in range(PARTS):
                index, _ = nearest(parts[:, p], shared.value[p])
                order = np.argsort(index, kind="stable")
                used, begins, counts = np.unique(index[order], return_index=True, return_counts=True)
                sums[p, used, :-1] += np.add.reduceat(parts[order, p], begins)
                sums[p, used, -1] += counts
        seen = np.flatnonzero(np.repeat(sums[..., -1] > 0, size + 1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums.reshape(-1)[seen])], ["place", "total"])

    found = map_batches(vectors.select("embedding"), run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    shared.destroy()
    sums = np.zeros((PARTS, entries, size + 1), np.int64)
    sums.reshape(-1)[found["place"].to_numpy()] = found["total"].to_numpy()
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), codebooks)


def fit_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks for ``embedding`` of all ``vectors``: part, entry, component.

    They start from the vectors with the smallest vec_ids and follow the means
    of all parts for four rounds. Fewer vectors than entries give smaller
    codebooks, none give empty ones. The vector with the smallest vec_id says
    how many components there are; others are left out.
    """
    first = _first_vectors(vectors)
    if not len(first):
        return np.zeros((PARTS, 0, 0), np.int64)
    if first.shape[1] % PARTS:
        raise ValueError(f"vectors of {first.shape[1]} components cannot be cut into {PARTS} equal parts")
    codebooks = first.reshape(len(first), PARTS, first.shape[1] // PARTS).swapaxes(0, 1)
    for _ in range(ROUNDS):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``code`` (index of the nearest entry for each part, in hex) and ``error`` (squared distance) of every usable vector.

    Keeps vec_id and label and drops other columns. Rows whose vector is null,
    of another length than the codebooks', or holds a null or a number that is
    not finite are left out. Repeated rows stay.
    """
    width = PARTS * codebooks.shape[2]
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parts in _blocks(batches, width) if width else ():
            found = [nearest(parts[:, p], shared.value[p]) for p in range(PARTS)]
            digits = np.column_stack([index for index, _ in found]).astype(np.uint8).tobytes().hex()
            codes = [digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array(sum(error for _, error in found))],
                ["vec_id", "label", "code", "error"])

    return map_batches(vectors.select("vec_id", "label", "embedding"), run,
                       vectors.select("vec_id", "label").schema.add("code", "string").add("error", "long"))


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, with the error of all vectors of its label and the digest of the codebooks."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    codebooks = fit_codebooks(vectors)
    codes, totals = run_folder(spark, "vector-codes"), run_folder(spark, "vector-codes-by-label")
    encode(vectors, codebooks).write.parquet(codes)
    found = spark.read.parquet(codes)
    # Written, so that Spark knows the size of the totals and broadcasts them only if they are few.
    found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).write.parquet(totals)
    return found.join(spark.read.parquet(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
