"""Toxicity of texts by a linear classifier over character n-grams.

The features of the classifier are the n-grams of a text, each worth its naive
Bayes log-count ratio, so n-grams that toxic texts share start out strong and
common ones start out near zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import linear
from areastats.llm.words import map_batches, slices

SIZES = (3, 4, 5, 6)


@dataclass
class ToxicityModel:
    """Weights of hashed n-grams and what to add to their sum."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; that of an empty text follows from the intercept alone."""
        rows = linear.character_ngrams(texts, SIZES, True, self.weights != 0)
        return linear.logistic(rows.sums(self.weights) + self.intercept)


def train(labelled: DataFrame, most_features: int = 6_000) -> ToxicityModel:
    """Fit the classifier on ``labelled`` (doc_id, text, toxic), a frame of bounded size.

    Rows with a null label are left out; without any rows every text scores
    0.5. Of all n-grams the ``most_features`` that set the labels apart most
    surely are kept.
    """
    known = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("toxic").cast("int").alias("toxic")
                            ).where("toxic is not null")
    slots, ratios = linear.strongest(
        known, lambda batch: linear.character_ngrams(batch.column("text"), SIZES, True), "toxic", most_features)
    values = np.zeros(2**linear.SLOT_BITS)
    values[slots] = ratios
    mask = values != 0
    rows, columns = linear.collect_rows(
        known, lambda batch: linear.character_ngrams(batch.column("text"), SIZES, True, mask), ["doc_id", "toxic"])
    weights, intercept = linear.fit(rows, columns["toxic"].astype(float), len(values), values=values)
    return ToxicityModel(weights.astype(np.float32), intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for the text of every document.

    Keeps doc_id and drops other columns. A null text counts as empty; repeated
    rows get the same score.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=linear.SLICE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")), pa.float64())],
                ["doc_id", "score"])

    scored = map_batches(documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str, most_rows: int = 12_000) -> DataFrame:
    """Toxicity of every document, by a classifier trained on the labelled documents that are not held out.

    Held out are the ids whose CRC-32, as text, leaves 2 when divided by 4. At
    most ``most_rows`` labelled documents are learned from.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out & F.col("toxic").isNotNull())
    known = linear.sample(labels, F.col("doc_id"), most_rows)
    model = train(documents.join(F.broadcast(known), "doc_id"))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
