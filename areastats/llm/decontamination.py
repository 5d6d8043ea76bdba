"""Documents that hold passages of a benchmark, found by greedy string tiling.

A document is tested against the benchmark items it shares a run of words
(a seed) with. The longest match between the two is marked, then the longest
in what is left of both, and so on, so passages are found in any order. The
share of an item that marked matches cover decides.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.words import map_batches, slices, split_words, word_runs
from areastats.session import shared_root

#: Words in the shortest match that counts; a shorter benchmark item must be matched whole.
SEED_WORDS = 5
#: Equal places of an item and a text that are looked at together.
HITS = 1_000_000
#: Bits of the hash by which documents without any seed are told apart early; bounds what is broadcast to 2**22 entries.
SIEVE_BITS = 22


def _equal_runs(item: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All longest runs of at least ``least`` equal words: places in the item, places in the text, and words."""
    ours, _ = word_runs(item, np.array([0, len(item)]), least)
    theirs, _ = word_runs(text, np.array([0, len(text)]), least)
    order = np.argsort(ours, kind="stable")
    low, high = np.searchsorted(ours[order], theirs, "left"), np.searchsorted(ours[order], theirs, "right")
    hits = np.cumsum(high - low)
    parts = [np.zeros((3, 0), np.int64)]
    begin = 0
    while begin < len(theirs):
        # Repeated words are equal in very many places, so these are made for a part of the text at a time.
        before = hits[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(hits, before + HITS, "right")))
        n = (high - low)[begin:end]
        j = np.repeat(np.arange(begin, end), n)
        i = order[np.repeat(low[begin:end] - np.cumsum(n) + n, n) + np.arange(len(j))] if len(j) else j
        parts.append(_joined(i, j, np.ones(len(j), np.int64)))
        begin = end
    i, j, places = _joined(*np.concatenate(parts, axis=1))
    return i, j, places + least - 1


def _joined(i: np.ndarray, j: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of equal places, those that follow one another in both lists made one."""
    by = np.lexsort((i, j - i))
    i, j, sizes = i[by], j[by], sizes[by]
    follows = (i[1:] == i[:-1] + sizes[:-1]) & (np.diff(j - i) == 0)
    begins = np.flatnonzero(np.append(True, ~follows)) if len(i) else np.zeros(0, np.int64)
    return np.stack([i[begins], j[begins], np.add.reduceat(sizes, begins) if len(i) else sizes])


def longest_matches(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word lists: (place in item, place in text, words) of matches, longest first.

    Running Karp-Rabin hashes find all runs of ``least`` equal words; runs that
    follow one another are one longer match. No word of either list is in two matches.
    """
    heap = [(-n, a, b) for a, b, n in zip(*(column.tolist() for column in _equal_runs(item, text, least)))]
    heapq.heapify(heap)
    used, taken, tiles = np.zeros(len(item), bool), np.zeros(len(text), bool), []
    while heap:
        n, a, b = heapq.heappop(heap)
        n = -n
        free = ~(used[a:a + n] | taken[b:b + n])
        if free.all():
            used[a:a + n] = taken[b:b + n] = True
            tiles.append((a, b, n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= least:
                heapq.heappush(heap, (start - end, a + start, b + start))
    return tiles


def _seeds(benchmark: DataFrame) -> DataFrame:
    """Every seed of each benchmark item, how many ``places`` of the item begin with it, and the item's number of words.

    An item of fewer words than a seed is one seed by itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=True)
            sizes = np.diff(words.first)
            for n in range(1, SEED_WORDS + 1):
                names, at = words.ngrams(n)
                owners = words.text_of_word()[at]
                right = np.minimum(sizes[owners], SEED_WORDS) == n
                owners, names = owners[right], names[right]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(owners)), pa.array(names.view(np.int64)), pa.array(sizes[owners])],
                    ["item_id", "seed", "words"])

    found = map_batches(benchmark, run, "item_id long, seed long, words long")
    return found.groupBy("item_id", "seed").agg(F.count("*").alias("places"), F.min("words").alias("words"))


def _documents_with_seeds(documents: DataFrame, sieve: np.ndarray, sizes: list[int]) -> DataFrame:
    """Documents that pass the sieve, with the distinct seeds, of the given ``sizes`` in words, that did."""
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(sieve))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).astype(bool)
        for batch in slices(batches):
            words = split_words(batch.column("text"), lower=True)
            text_of_word, parts = words.text_of_word(), [np.zeros((2, 0), np.int64)]
            for n in sizes:
                names, at = words.ngrams(n)
                passed = known[(names >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)]
                parts.append(np.stack([text_of_word[at[passed]], names[passed].view(np.int64)]))
            owners, names = np.unique(np.concatenate(parts, axis=1), axis=1)
            rows = np.unique(owners)
            first = np.searchsorted(owners, np.append(rows, len(batch)))
            seeds = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(names))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(rows)) for c in batch.columns), seeds],
                                             [*batch.schema.names, "seeds"])

    return map_batches(documents, run, "doc_id long, text string, seeds array<long>")


def find_contamination(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """Pairs of documents (doc_id, text) and benchmark items (item_id, text) whose matches cover enough of the item.

    Returns doc_id, item_id, ``coverage`` (share of the item's words in matches
    of at least five words, capitals A to Z aside), ``matches`` and ``longest``
    (in words), one row per pair from ``coverage`` on. An item of fewer than
    five words is found where it occurs whole. Null or empty texts match nothing;
    repeated rows count once; other columns are dropped.
    """
    spark = documents.sparkSession
    shared_root(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").alias("item"))
    seeds = _seeds(items.select("item_id", F.col("item").alias("text"))).checkpoint()
    buckets = seeds.select(F.shiftrightunsigned("seed", 64 - SIEVE_BITS).alias("bucket"),
                           F.least("words", F.lit(SEED_WORDS)).alias("size")).distinct().toArrow()
    sieve = np.zeros(2**SIEVE_BITS, bool)
    sieve[buckets["bucket"].to_numpy()] = True
    found = _documents_with_seeds(documents.select(F.col("doc_id").cast("long"), "text"), sieve,
                                  buckets["size"].unique().to_pylist()).checkpoint()
    # A shared seed covers at most SEED_WORDS words of an item, so a pair with too few of them, such as one common phrase, is not tiled.
    pairs = found.select("doc_id", F.explode("seeds").alias("seed")).join(seeds, "seed").groupBy("doc_id", "item_id").agg(
        F.sum("places").alias("places"), F.min("words").alias("words"))
    pairs = pairs.where(SEED_WORDS * F.col("places") / F.col("words") >= coverage).select("doc_id", "item_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, others = split_words(batch.column("text"), lower=True), split_words(batch.column("item"), lower=True)
            rows = []
            for n in range(len(batch)):
                item = others.names[others.first[n]:others.first[n + 1]]
                tiles = longest_matches(item, texts.names[texts.first[n]:texts.first[n + 1]], min(SEED_WORDS, max(len(item), 1)))
                sizes = [size for *_, size in tiles]
                rows.append((sum(sizes) / max(len(item), 1), len(sizes), max(sizes, default=0)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"),
                 *(pa.array(c, k) for c, k in zip(zip(*rows), (pa.float64(), pa.int64(), pa.int64())))],
                ["doc_id", "item_id", "coverage", "matches", "longest"])

    texts = pairs.join(found.select("doc_id", "text"), "doc_id").join(items, "item_id")
    tiled = map_batches(texts.select("doc_id", "item_id", "text", "item"), run,
                        "doc_id long, item_id long, coverage double, matches long, longest long")
    return tiled.where(F.col("coverage") >= coverage).dropDuplicates(["doc_id", "item_id"])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the items."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
