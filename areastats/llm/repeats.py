"""Removal of passages that an earlier document holds as well, found by recompression.

Recompression renames a text in rounds: first runs of one word, then, again and
again, pairs of neighbours become symbols of their own. A symbol's name is a hash of what it
stands for, so all tasks name equal runs and pairs alike without exchanging a
dictionary, and equal passages get equal symbols inside, whatever stands around
them. Every window of words is filed under the largest symbol that lies inside
it together with all that its forming depended on. Windows whose symbol occurs in
one document only are done with; the others are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from areastats.llm.words import Words, map_batches, mix, slices, split_words, text_bytes
from areastats.session import shared_root

#: Words in the shortest passage that counts as repeated.
WINDOW = 13
#: Rounds of renaming pairs; symbols of later ones seldom fit into a window.
ROUNDS = 3
_FAR = 1 << 40


def _neighbours(values: np.ndarray, text: np.ndarray, edge: int, step: int) -> np.ndarray:
    """For each symbol the value of the one before (step -1) or after (step 1) it in its text, or ``edge``."""
    moved = np.full(len(values), edge, values.dtype)
    if step < 0:
        moved[1:] = np.where(text[1:] == text[:-1], values[:-1], edge)
    else:
        moved[:-1] = np.where(text[1:] == text[:-1], values[1:], edge)
    return moved


def recompress(names: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols of each round: name, words it stands for, and the range of words that decided that it forms.

    ``text`` tells which text a word belongs to. A symbol at the edge of a text
    that would look otherwise with more text around gets an endless range.
    """
    low = np.arange(len(names))
    high, size = low + 1, np.ones(len(names), np.int64)
    yield names, size, low, high

    # Runs: a word and its equal neighbours become one symbol; what differs on either side decides where it ends.
    begins = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])))
    size = np.diff(np.append(begins, len(names)))
    ends, runs, text = begins + size - 1, names[begins], text[begins]
    low, high = _neighbours(low[ends], text, -_FAR, -1), _neighbours(high[begins], text, _FAR, 1)
    names = np.where(size > 1, mix(runs + size.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), runs)

    for turn in range(1, ROUNDS + 1):
        # Pairs: names fall into left and right ones; a left one followed by a right one becomes one with it.
        right = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(names), bool)
        pair[:-1] = ~right[:-1] & right[1:] & (text[1:] == text[:-1])
        second = np.append(False, pair[:-1])
        after, before = _neighbours(high, text, _FAR, 1), _neighbours(low, text, -_FAR, -1)
        low, high = np.where(right & ~second, np.minimum(low, before), low), np.where(right, high, np.maximum(high, after))
        following = np.flatnonzero(pair) + 1
        names, size = names.copy(), size.copy()
        names[pair] = mix(names[pair] * np.uint64(0xD6E8FEB86659FD93) + names[following])
        size[pair] += size[following]
        low[pair] = np.minimum(low[pair], low[following])
        keep = ~second
        names, size, low, high, text = names[keep], size[keep], low[keep], high[keep], text[keep]
        yield names, size, low, high


def window_symbols(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of words: its name, where it begins, and the symbol it is filed under."""
    names, at = words.ngrams(WINDOW)
    if not len(at):
        return names, at, names
    best = np.zeros((WINDOW + 1, len(words.names) + WINDOW), np.uint64)
    for symbols, size, low, high in recompress(words.names, words.text_of_word()):
        fits = (high - low <= WINDOW) & (low >= 0)
        rank = (np.minimum(size[fits], 63).astype(np.uint64) << np.uint64(58)) | (symbols[fits] >> np.uint64(6))
        np.maximum.at(best, ((high - low)[fits], low[fits]), rank)
    for span in range(1, WINDOW + 1):
        np.maximum(best[span], best[span - 1], out=best[span])
    symbols = best[WINDOW][at]
    for shift in range(1, WINDOW):
        np.maximum(symbols, best[WINDOW - shift][at + shift], out=symbols)
    return names, at, symbols


def _per_document(ids: pa.Array, owners: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    """Rows (doc_id, value) of the distinct values of each document."""
    # Most repeats stand side by side; without them there is less to sort.
    new = np.append(True, (values[1:] != values[:-1]) | (owners[1:] != owners[:-1]))[:len(values)]
    owners, values = owners[new], values[new]
    order = np.lexsort((values, owners))
    owners, values = owners[order], values[order]
    new = np.append(True, (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])) if len(values) else np.zeros(0, bool)
    return pa.RecordBatch.from_arrays([ids.take(pa.array(owners[new])), pa.array(values[new].view(np.int64))], ["doc_id", name])


def _symbols(documents: DataFrame) -> DataFrame:
    """Every symbol that windows of a document are filed under."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            _, at, symbols = window_symbols(words)
            yield _per_document(batch.column("doc_id"), words.text_of_word()[at], symbols, "symbol")

    return map_batches(documents, run, "doc_id long, symbol long")


def _members(values: np.ndarray, owners: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its owner; values are in the order of their owners."""
    found = np.zeros(len(values), bool)
    first = np.searchsorted(owners, np.arange(len(lists) + 1))
    for i, members in enumerate(lists):
        if members.is_valid:
            a, b = first[i], first[i + 1]
            found[a:b] = np.isin(values[a:b].view(np.int64), members.values.to_numpy(zero_copy_only=False))
    return found


def _windows(documents: DataFrame) -> DataFrame:
    """The windows of each document that may be in another, by its list ``shared`` of symbols that others have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(batch.column("shared").is_valid())
            words = split_words(batch.column("text"))
            names, at, symbols = window_symbols(words)
            owners = words.text_of_word()[at]
            open_ = _members(symbols, owners, batch.column("shared"))
            yield _per_document(batch.column("doc_id"), owners[open_], names[open_], "window")

    return map_batches(documents, run, "doc_id long, window long")


def _without(texts: pa.Array, lists: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Each text without the words that a window in its list covers; its words before, and how many went."""
    words = split_words(texts)
    names, at = words.ngrams(WINDOW)
    at = at[_members(names, words.text_of_word()[at], lists)]
    edges = np.zeros(len(words.names) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    kept = np.cumsum(edges[:-1]) == 0
    before = np.append(0, np.cumsum(kept))
    left = before[words.first[1:]] - before[words.first[:-1]]

    # Keep the bytes of kept words and one space after each but the last of a text.
    _, offsets = text_bytes(texts)
    starts, ends = words.starts[kept], words.ends[kept]
    edges = np.zeros(len(words.data) + 2, np.int64)
    edges[starts] += 1
    edges[ends] -= 1
    chosen = np.cumsum(edges[:-1]) > 0
    data = np.append(words.data, np.uint8(32))
    last = np.zeros(len(ends), bool)
    last[np.cumsum(left)[left > 0] - 1] = True
    chosen[ends[~last]] = True
    data[ends[~last]] = 32
    data, places = data[chosen], np.append(0, np.cumsum(chosen))[offsets]
    text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data))
    total = np.diff(words.first)
    return text.cast(pa.string()), pa.array(total.astype(np.int64)), pa.array((total - left).astype(np.int64))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every word in a passage of 13 words that also begins in a document with a smaller doc_id.

    Takes doc_id and text; returns doc_id, ``text`` (the words left, with single
    spaces), ``n_words`` before and ``n_removed``. Passages are judged on the
    texts as given, and the first document that has one keeps it, also where it
    repeats within. Null and empty texts have no words; other columns are dropped.
    """
    shared_root(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    met = F.count("*").over(Window.partitionBy("symbol"))
    shared = _symbols(documents).withColumn("met", met).where("met > 1").select("doc_id", "symbol")
    # Single values take less room in a shuffle than lists of one, so they are gathered after it.
    shared = shared.repartition("doc_id").groupBy("doc_id").agg(F.collect_list("symbol").alias("shared"))
    first = F.min("doc_id").over(Window.partitionBy("window"))
    # Both joins keep all documents, so the texts are shuffled once for the two.
    repeated = _windows(documents.join(shared, "doc_id", "left")).withColumn("first", first).where("first < doc_id").select("doc_id", "window")
    repeated = repeated.repartition("doc_id").groupBy("doc_id").agg(F.collect_list("window").alias("repeated"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_without(batch.column("text"), batch.column("repeated"))],
                                             ["doc_id", "text", "n_words", "n_removed"])

    return map_batches(documents.join(repeated, "doc_id", "left"), run, "doc_id long, text string, n_words long, n_removed long")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones hold, with a digest of the words left."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
