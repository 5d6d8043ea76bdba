"""Packing of tokenized documents into windows of equal length with little padding."""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.words import map_batches, slices

PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

#: A space between two other characters always begins a token, so texts may be cut there.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_DOUBLE_SPACE = re.compile(r"\s\s")


#: How byte-level tokenizers cut a text before they merge bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Known(dict):
    """Ranks of the tokens of each word after a space, as bytes; emptied when it holds ``most`` words."""

    def __init__(self, encode, most: int):
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        self[word] = ranks = array("I", self.encode(" " + word)).tobytes()
        return ranks


class WordTokenizer:
    """Token ids of texts by a byte-level tokenizer file, looked up per word so that a word is tokenized once.

    Reads the vocabulary and merges of a ``tokenizers`` JSON file and merges
    bytes with ``tiktoken``, which gives the same ids in a fraction of the time.
    The file's added tokens, such as the one that ends a text, are found in the
    text first and are one id each.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.added = {t["content"]: t["id"] for t in content.get("added_tokens", ())}
        self.find_added = re.compile("(" + "|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")").split
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        letters = _byte_letters()
        tokens = [*letters, *("".join(m) for m in merges)]
        byte = {letter: i for i, letter in enumerate(letters)}
        ranks = {bytes(byte[c] for c in token): rank for rank, token in enumerate(tokens)}
        self.ids = np.array([model["vocab"][t] for t in tokens], "<u4")
        self.encode_ranks = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks,
                                              special_tokens={}).encode_ordinary
        self.known = _Known(self.encode_ranks, most_words)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text as unsigned 32-bit little-endian integers."""
        if any(token in text for token in self.added):
            parts = self.find_added(text)
            return np.concatenate([np.array([self.added[part]], "<u4") if i % 2 else self._encode_plain(part) for i, part in enumerate(parts)])
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> np.ndarray:
        head, *rest = _CUT.split(text) if _DOUBLE_SPACE.search(text) else text.split(" ")
        first = array("I", self.encode_ranks(head)).tobytes()
        return self.ids[np.frombuffer(first + b"".join(map(self.known.__getitem__, rest)), np.uint32)]


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes for themselves, others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def balance(sizes: list[int], windows: int) -> tuple[int, list[list[int]]]:
    """Share items among ``windows`` by multiway differencing; returns the largest sum and the items of each window.

    Every item begins as a partial partition of its own. The two partitions
    whose window sums differ most are merged, the fullest window of one with
    the emptiest of the other, until one partition is left.
    """
    left, right = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    nodes = len(sizes) + 1  # node 0 is empty, node i + 1 is item i
    heap = []
    for i, size in enumerate(sizes):
        sums, slots = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[0], slots[0] = size, i + 1
        heap.append((-size, i, sums, slots))
    heapq.heapify(heap)
    count = len(sizes)
    while len(heap) > 1:
        _, _, sums, slots = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        sums, others = sums + more[::-1], others[::-1]
        both = (slots > 0) & (others > 0)
        merged = np.where(slots > 0, slots, others)
        merged[both] = nodes + np.arange(both.sum())
        left.append(slots[both])
        right.append(others[both])
        nodes += int(both.sum())
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), count, sums, merged[order]))
        count += 1
    _, _, sums, slots = heap[0]
    left, right = np.concatenate(left[1:] or left), np.concatenate(right[1:] or right)
    members = []
    for slot in slots.tolist():
        items, todo = [], [slot] if slot else []
        while todo:
            node = todo.pop()
            if node <= len(sizes):
                items.append(node - 1)
            else:
                todo += (int(left[node - len(sizes) - 1]), int(right[node - len(sizes) - 1]))
        members.append(items)
    return int(sums[0]), members


def fill_windows(sizes: list[int], window: int) -> list[list[int]]:
    """Share items among as few near-equal windows as hold them; one more window each time one overflows."""
    count = -(-sum(sizes) // window)
    while True:
        fullest, members = balance(sizes, count)
        if fullest <= window:
            return members
        count += 1


def pack(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", window: int = 1024,
         end_id: int = 0, part: int = 256, windows_at_once: int = 128) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``window`` tokens.

    A document is cut into full windows; what is left of it is cut into parts
    of at most ``part`` tokens, and the parts of ``windows_at_once`` windows'
    worth of text are balanced by multiway differencing. Each task packs the
    documents it reads, so nothing is shuffled.

    Returns one row per piece of a document: the document's ``key``, the
    piece's ``start`` and ``length`` in its tokens, the token ``ids``
    (unsigned 32-bit little-endian), ``doc_tokens``, ``sequence_id`` and the
    ``offset`` in that sequence. A null text counts as empty: its one token is
    ``end_id``. Repeated rows are packed each for itself; an empty table gives
    no rows; other columns are not kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = WordTokenizer(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 32
        parts: list[tuple] = []
        waiting = 0

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

        def settle() -> Iterator[tuple]:
            nonlocal sequence
            for members in fill_windows([p[2] for p in parts], window):
                offset = 0
                for i in sorted(members):
                    yield (*parts[i], sequence, offset)
                    offset += parts[i][2]
                sequence += bool(members)

        for batch in slices(batches, text):
            found = []
            for doc, body in zip(batch.column(key).to_pylist(), batch.column(text).to_pylist()):
                ids = np.append(tokenizer.encode(body or ""), np.uint32(end_id)).astype("<u4")
                full = len(ids) // window * window
                for start in range(0, full, window):
                    found.append((doc, start, window, ids[start:start + window].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                for start in range(full, len(ids), part):
                    piece = ids[start:start + part]
                    parts.append((doc, start, len(piece), piece.tobytes(), len(ids)))
                    waiting += len(piece)
                if waiting >= 2 * windows_at_once * window:
                    later, parts = parts[len(parts) // 2:], parts[:len(parts) // 2]
                    found += settle()
                    parts, waiting = later, sum(p[2] for p in later)
            if found:
                yield rows(found)
        if parts:
            yield rows(list(settle()))

    kind = documents.schema[key].dataType.simpleString()
    types = [pa.string() if kind == "string" else pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(),
             pa.int64(), pa.int64()]
    names = [key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kind = "string" if kind == "string" else "long"
    return map_batches(documents.select(key, text), run, f"`{key}` {kind}, {PIECES}")


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where the tokens of every document went, with a CRC-32 of each piece's ids.

    The tokenizer is the byte-level one in the folder that TOKENIZER_DIR names, unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
