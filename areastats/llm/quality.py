"""Text quality by co-training: a classifier of the text and one of the page's metadata teach each other.

Both views start from the same labelled documents. In each round, all documents
without a label are scored, and either view learns from those that the other is
sure of: they add to the counts of good and bad documents that have a feature.
The views' scores are then calibrated and combined on labelled documents that
took no part in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import linear
from areastats.llm.linear import Rows
from areastats.llm.words import map_batches, slices

SIZES = (1, 2, 3)
METADATA = ("lang", "source", "n_chars")
#: A view passes on a label when it gives the other label a chance below this.
DOUBT = 0.03
#: Features for the share of distinct words in a text, in eighths; 9 stands for texts of few words.
_VARIETY = linear.hashed_words([f"varied={n}" for n in range(10)])
#: Documents whose features are laid out as a table at a time.
_TABLE_ROWS = 1_000


def _varied(texts: list[str | None]) -> np.ndarray:
    words = [(t or "").split() for t in texts]
    return _VARIETY[[(8 * len(set(w)) // len(w) if len(w) >= 16 else 9) for w in words]]


def text_view(batch: pa.RecordBatch) -> Rows:
    """Hashed character n-grams of the text, capitals as they are, and how varied its words are."""
    grams = linear.character_ngrams(batch.column("text"), SIZES, False)
    varied = _varied(batch.column("text").to_pylist())
    return linear.distinct_rows(np.append(grams.slots, varied), np.append(grams.owners, np.arange(len(varied))), len(varied))


def text_table(texts: pa.Array, slots: np.ndarray) -> np.ndarray:
    """Which of the ``slots`` each text has, one row for each text."""
    table = linear.ngram_table(texts, SIZES, False, slots)
    varied = _varied(texts.to_pylist())
    table |= varied[:, None] == slots
    return table


def metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """Slots of each document's language, source, size, and size within the language, a column and a range of slots for each."""
    rows = [(f"lang={lang}", f"source={source}", f"size={(size or 0).bit_length()}", f"size={lang}/{(size or 0).bit_length()}")
            for lang, source, size in zip(*(batch.column(c).to_pylist() for c in METADATA))]
    names = sorted({w for row in rows for w in row})
    slot = dict(zip(names, linear.hashed_words(names)))
    slots = np.array([slot[w] for row in rows for w in row], np.int64).reshape(len(rows), 4)
    return slots + (np.arange(4) << linear.SLOT_BITS)


def _ratios(ones: np.ndarray, zeros: np.ndarray, of_one: int, of_zero: int) -> np.ndarray:
    """Naive Bayes log-count ratios of features, 0 for those never seen."""
    share = (of_one + 1) / (of_one + of_zero + 2)
    return np.log((ones + 2 * share) / (zeros + 2 * (1 - share))) - np.log(share / (1 - share))


@dataclass
class TextView:
    """Weights of the text's features, and what to add to their sum for calibrated log odds."""

    slots: np.ndarray
    weights: np.ndarray
    shift: float

    def odds(self, table: np.ndarray) -> np.ndarray:
        return table.astype(np.float32) @ self.weights.astype(np.float32) + self.shift


@dataclass
class MetadataView:
    """Log-count ratios of the metadata's slots, in ascending order, and how much each column of them counts."""

    slots: np.ndarray
    ratios: np.ndarray
    shares: np.ndarray

    def columns(self, slots: np.ndarray) -> np.ndarray:
        if not len(self.slots):
            return np.zeros(slots.shape)
        at = np.minimum(np.searchsorted(self.slots, slots), len(self.slots) - 1)
        return np.where(self.slots[at] == slots, self.ratios[at], 0.0)

    def odds(self, slots: np.ndarray) -> np.ndarray:
        return self.columns(slots) @ self.shares[:-1] + self.shares[-1]


@dataclass
class QualityModel:
    """Both views and how much each counts in the combined score."""

    text: TextView
    metadata: MetadataView
    shares: np.ndarray

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        texts = batch.column("text")
        text = [self.text.odds(text_table(texts.slice(i, _TABLE_ROWS), self.text.slots)) for i in range(0, len(texts), _TABLE_ROWS)]
        text = np.concatenate([np.zeros(0), *text])
        return linear.logistic(np.column_stack([text, self.metadata.odds(metadata_view(batch)), np.ones(len(batch))]) @ self.shares)


def _features(documents: DataFrame, chosen: np.ndarray, columns: list[str]) -> DataFrame:
    """``columns`` of the documents with their ``bits``, one for each chosen slot of the text, and metadata ``slots``."""
    shared = documents.sparkSession.sparkContext.broadcast(chosen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in slices(batches, most=linear.SLICE_BYTES):
            for i in range(0, len(large), _TABLE_ROWS):
                batch = large.slice(i, _TABLE_ROWS)
                bits = np.packbits(text_table(batch.column("text"), shared.value), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in columns), pa.array([b.tobytes() for b in bits], pa.binary()),
                     pa.array([s.tobytes() for s in metadata_view(batch)], pa.binary())], [*columns, "bits", "slots"])

    return map_batches(documents.select(*columns, "text", *METADATA), run,
                       documents.select(*columns).schema.add("bits", "binary").add("slots", "binary"))


def _unpack(bits: pa.Array, slots: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Table of the text's features and metadata slots, as ``_features`` packed them."""
    packed = np.frombuffer(b"".join(bits.to_pylist()), np.uint8).reshape(len(bits), (n + 7) // 8)
    return np.unpackbits(packed, axis=1, count=n), np.frombuffer(b"".join(slots.to_pylist()), np.int64).reshape(len(slots), 4)


class _Counts:
    """Bad and good documents that have each feature of the text, all of them last, and each of the metadata's ``slots``."""

    def __init__(self, n: int):
        self.text = np.zeros((2, n + 1), np.int64)
        self.slots, self.metadata = np.zeros(0, np.int64), np.zeros((2, 0), np.int64)

    def add(self, table: np.ndarray, slots: np.ndarray, for_text: np.ndarray, for_metadata: np.ndarray) -> None:
        """Count documents under the labels that each view is to learn; -1 stands for none."""
        for label in (0, 1):
            rows = for_text == label
            self.text[label, :-1] += table[rows].sum(axis=0, dtype=np.int64)
            self.text[label, -1] += rows.sum()
            found, times = np.unique(slots[for_metadata == label], return_counts=True)
            self.add_metadata(found, np.stack([times * (label == 0), times * (label == 1)]))

    def add_metadata(self, slots: np.ndarray, counts: np.ndarray) -> None:
        """Add counts, bad ones first, of distinct slots; only slots that occur are kept."""
        merged, at = np.unique(np.append(self.slots, slots), return_inverse=True)
        total = np.zeros((2, len(merged)), np.int64)
        total[:, at[:len(self.slots)]] = self.metadata
        total[:, at[len(self.slots):]] += counts
        self.slots, self.metadata = merged, total

    def __add__(self, other: _Counts) -> _Counts:
        both = _Counts(self.text.shape[1] - 1)
        both.text = self.text + other.text
        for part in (self, other):
            both.add_metadata(part.slots, part.metadata)
        return both


def _sure(odds: np.ndarray) -> np.ndarray:
    """Labels of the documents that a view is sure of, -1 for the others."""
    chance = linear.logistic(odds)
    return np.where(np.minimum(chance, 1 - chance) < DOUBT, chance > 0.5, -1)


def _count_sure(features: DataFrame, text: TextView, metadata: MetadataView) -> _Counts:
    """Counts over all rows of ``features``, each view's under the labels that the other one is sure of."""
    n = len(text.slots)
    shared = features.sparkSession.sparkContext.broadcast((text, metadata))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, metadata = shared.value
        counts = _Counts(n)
        for large in batches:
            for i in range(0, len(large), _TABLE_ROWS):
                batch = large.slice(i, _TABLE_ROWS)
                table, slots = _unpack(batch.column("bits"), batch.column("slots"), n)
                counts.add(table, slots, _sure(metadata.odds(slots)), _sure(text.odds(table)))
        for view, slots, found in ((0, np.arange(n + 1), counts.text), (1, counts.slots, counts.metadata)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slots), view)), pa.array(slots), pa.array(found[0]), pa.array(found[1])],
                                             ["view", "slot", "zeros", "ones"])

    found = map_batches(features.select("bits", "slots"), run, "view long, slot long, zeros long, ones long").groupBy("view", "slot").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow()
    shared.destroy()
    view, slot, zeros, ones = (found[c].to_numpy() for c in ("view", "slot", "zeros", "ones"))
    counts = _Counts(n)
    counts.text[:, slot[view == 0]] = zeros[view == 0], ones[view == 0]
    counts.add_metadata(slot[view == 1], np.stack([zeros[view == 1], ones[view == 1]]))
    return counts


def train(documents: DataFrame, labels: DataFrame, rounds: int = 3, most_labelled: int = 8_000,
          most_features: int = 3_000) -> QualityModel:
    """Co-train on at most ``most_labelled`` labelled documents, picked by id, and on all documents without a label.

    ``labels`` holds doc_id and quality (1 good, 0 bad); null labels are left
    out. A fourth of the labelled documents is held out for calibration. The
    features of the others are kept on the executors' disks during training.
    """
    labels = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = linear.sample(labels, F.col("doc_id"), most_labelled)
    rows = documents.select("doc_id", "text", *METADATA).join(F.broadcast(chosen), "doc_id")
    slots, _ = linear.strongest(rows, text_view, "quality", most_features)
    found = _features(rows, slots, ["doc_id", "quality"]).toArrow().sort_by("doc_id").combine_chunks()
    table, metadata = _unpack(found["bits"], found["slots"], len(slots))
    known = found["quality"].to_numpy()
    held = np.arange(len(known)) % 4 == 3
    learned = table[~held].astype(np.float32)
    own = _Counts(len(slots))
    own.add(table[~held], metadata[~held], known[~held], known[~held])

    def learn(more: _Counts) -> tuple[TextView, MetadataView]:
        """Fit both views to the labelled documents, with features valued by all counts."""
        both = own + more
        zeros, ones = both.text
        weights, intercept = linear.fit_table(learned, known[~held].astype(np.float32), _ratios(ones[:-1], zeros[:-1], ones[-1], zeros[-1]))
        slope, shift = linear.calibrate(table[held] @ weights + intercept, known[held])
        text = TextView(slots, slope * weights, slope * intercept + shift)
        zeros, ones = both.metadata
        # Every document has one slot of the first column.
        first = both.slots < 1 << linear.SLOT_BITS
        view = MetadataView(both.slots, _ratios(ones, zeros, ones[first].sum(), zeros[first].sum()), np.zeros(5))
        view.shares = linear.calibrate(view.columns(metadata[held]), known[held])
        return text, view

    others = _features(documents, slots, ["doc_id"]).join(labels, "doc_id", "left_anti").persist(StorageLevel.DISK_ONLY)
    text, meta = learn(_Counts(len(slots)))
    for _ in range(rounds):
        text, meta = learn(_count_sure(others, text, meta))
    others.unpersist()
    views = np.column_stack([text.odds(table[held]), meta.odds(metadata[held])])
    return QualityModel(text, meta, linear.calibrate(views, known[held]))


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``keep`` (from ``threshold`` on) to all columns of the documents.

    Null texts and metadata count as values of their own; repeated rows get the
    same score. Columns that already have these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("quality_score", "keep")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=linear.SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch), pa.float64())],
                                             [*batch.schema.names, "quality_score"])

    scored = map_batches(documents, run, documents.select("*").schema.add("quality_score", "double"))
    return scored.withColumn("keep", F.col("quality_score") >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(documents, model).select("doc_id", "quality_score", "keep")
