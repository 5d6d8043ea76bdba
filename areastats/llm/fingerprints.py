"""Merkle tree fingerprints: equal roots for equal texts, and the places where other texts differ.

Lines are the paragraphs of a text. A paragraph whose digest ends in a zero
pair of bits closes a section, and within a paragraph a word in four, picked by
its name, closes a run of words; so an edit moves no border but its own. A
fingerprint keeps the digests and sizes of all sections, paragraphs and runs.
Two of them are compared from the top, and only what differs is opened.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from areastats.llm.words import SLICE_BYTES, map_batches, mix, slices, split_words

#: A run of words ends at the latest after this many.
LONGEST_RUN = 16
#: Digest of a branch and its size: paragraphs of a section, runs of a paragraph, or bytes of a run.
_BRANCH = np.dtype([("digest", "<u8"), ("size", "<u4")])
_RUN = np.dtype([("digest", "<u4"), ("size", "<u4")])
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _upper(text: bytes) -> tuple[str, list[tuple[bytes, int]], list[bytes], list[int]]:
    """Root, sections (digest, paragraphs), and digests and sizes of the paragraphs, each with the line end after it."""
    tree, section, sections, digests, sizes, count = blake2b(digest_size=16), blake2b(digest_size=16), [], [], [], 0
    for paragraph in text.split(b"\n"):
        digest = blake2b(paragraph, digest_size=16).digest()
        section.update(digest)
        digests.append(digest[:8])
        sizes.append(len(paragraph) + 1)
        count += 1
        if not digest[0] & 3:
            tree.update(section.digest())
            sections.append((section.digest()[:8], count))
            section, count = blake2b(digest_size=16), 0
    tree.update(section.digest())
    if count:
        sections.append((section.digest()[:8], count))
    return tree.hexdigest(), sections, digests, sizes


def _run_begins(starts: np.ndarray, names: np.ndarray, paragraphs: np.ndarray) -> np.ndarray:
    """Where runs of words begin: with each paragraph, after a closing word, and after the longest run."""
    if not len(starts):
        return paragraphs
    owner = np.searchsorted(paragraphs, starts, "right")
    opens = np.append(True, owner[1:] != owner[:-1])
    begins = np.flatnonzero(opens | np.append(True, (names[:-1] & np.uint64(3)) == 0))
    place = np.arange(len(names)) - np.repeat(begins, np.diff(np.append(begins, len(names))))
    return np.union1d(paragraphs, starts[(place % LONGEST_RUN == 0) & ~opens])


def fingerprints(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text: its root, then its sections, paragraphs and runs of words in base 64."""
    words, made = split_words(texts), []
    at = 0
    for i, text in enumerate(texts.to_pylist()):
        data = (text or "").encode("utf-8", "surrogatepass")
        top, sections, digests, sizes = _upper(data)
        paragraphs = np.cumsum([0, *sizes[:-1]])
        own = slice(words.first[i], words.first[i + 1])
        begins = _run_begins(words.starts[own] - at, words.names[own], paragraphs)
        at += len(data)
        # The end of the last line is counted as well, so no run is empty.
        letters = np.frombuffer(data + b"\n", np.uint8)
        lengths = np.diff(np.append(begins, len(letters)))
        place = np.arange(len(letters)) - np.repeat(begins, lengths)
        factors = mix(np.arange(1001, 1001 + lengths.max(), dtype=np.uint64)) | np.uint64(1)
        runs = np.zeros(len(begins), _RUN)
        runs["digest"] = mix(np.add.reduceat(_BYTE_VALUES[letters] * factors[place], begins)) >> np.uint64(32)
        runs["size"] = lengths
        lines = np.zeros(len(digests), _BRANCH)
        lines["digest"] = np.frombuffer(b"".join(digests), "<u8")
        lines["size"] = np.diff(np.append(np.searchsorted(begins, paragraphs), len(begins)))
        parts = np.zeros(len(sections), _BRANCH)
        parts["digest"] = np.frombuffer(b"".join(d for d, _ in sections), "<u8")
        parts["size"] = [n for _, n in sections]
        made.append(":".join([top, *(b64encode(layer.tobytes()).decode() for layer in (parts, lines, runs))]))
    return pa.array(made, pa.string())


def _layers(fingerprint: str) -> list[np.ndarray]:
    return [np.frombuffer(b64decode(x), kind) for x, kind in zip(fingerprint.split(":")[1:], (_BRANCH, _BRANCH, _RUN))]


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which digests either side has in common with the other, each occurrence counted once."""
    def found(x: list[int], left: Counter) -> np.ndarray:
        same = np.zeros(len(x), bool)
        for i, digest in enumerate(x):
            if left.get(digest, 0):
                left[digest] -= 1
                same[i] = True
        return same

    x, y = a.tolist(), b.tolist()
    return found(x, Counter(y)), found(y, Counter(x))


def _equal_runs(a: list[np.ndarray], b: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which runs of words of two trees lie under equal branches; only branches that differ are opened."""
    same = [np.zeros(len(a[0]), bool), np.zeros(len(b[0]), bool)]
    for level in range(3):
        left = [np.flatnonzero(~s) for s in same]
        for s, rows, found in zip(same, left, _shared(a[level]["digest"][left[0]], b[level]["digest"][left[1]])):
            s[rows] = found
        if level < 2:
            same = [np.repeat(s, tree[level]["size"]) for s, tree in zip(same, (a, b))]
    return same[0], same[1]


def edited_places(a: str, b: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Places (first byte, byte after the last) in either text that the other one lacks; text that only moved is in none."""
    if a.split(":")[0] == b.split(":")[0]:
        return [], []
    trees, places = (_layers(a), _layers(b)), []
    for tree, same in zip(trees, _equal_runs(*trees)):
        ends = np.cumsum(tree[2]["size"], dtype=np.int64)
        turns = np.flatnonzero(np.diff(np.concatenate([[True], same, [True]]).astype(np.int8)))
        borders = np.append(0, ends)[turns].clip(max=ends[-1] - 1).tolist()
        places.append([(x, y) for x, y in zip(borders[::2], borders[1::2]) if x < y])
    return places[0], places[1]


def likeness(a: str, b: str) -> float:
    """Share of the bytes of two texts that lie under equal branches; 1 for equal roots."""
    if a.split(":")[0] == b.split(":")[0]:
        return 1.0
    one, two = _layers(a), _layers(b)
    same, others = _equal_runs(one, two)
    sizes, more = one[2]["size"].astype(np.int64), two[2]["size"].astype(np.int64)
    return float((sizes[same].sum() + more[others].sum()) / (sizes.sum() + more.sum()))


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``columns`` maps each text column to the name of its fingerprint; all
    others stay. A null text counts as empty. Rows are independent, so repeated
    rows get equal fingerprints and an empty table stays empty.
    """
    kept = [c for c in texts.columns if c not in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns)), SLICE_BYTES // 2):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(fingerprints(batch.column(c)) for c in columns)],
                [*kept, *columns.values()])

    schema = texts.select(*kept).schema
    for name in columns.values():
        schema = schema.add(name, "string")
    return map_batches(texts.select(*kept, *columns), run, schema)


def add_likeness(frame: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column with the ``likeness`` of two fingerprint columns for each of ``pairs`` (name: both columns)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = [pa.array([likeness(x, y) for x, y in zip(batch.column(a).to_pylist(), batch.column(b).to_pylist())],
                              pa.float64()) for a, b in pairs.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *pairs])

    schema = frame.select("*").schema
    for name in pairs:
        schema = schema.add(name, "double")
    return map_batches(frame, run, schema)
