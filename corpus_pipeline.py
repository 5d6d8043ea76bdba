"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, with all columns; the last returns the packed pieces. Between stages the
documents are written to the session's checkpoint folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import decontamination, near_duplicates, packing, quality, secret_scan
from areastats.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score_quality(docs, model).where("keep").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, and one of identical rows.

    Rows without doc_id belong to no group and stay.
    """
    firsts = near_duplicates.near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates().unionByName(docs.where("doc_id is null"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold at least half of a benchmark item."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    found = secret_scan.scan(docs, run_folder(spark, "secret-ledger")).where(F.size("spans") > 0)
    found = found.select("blob", "spans").dropDuplicates(["blob"])
    rows = docs.select(F.struct(*docs.columns).alias("row"), secret_scan.blob_of(F.col("text")).alias("blob")).join(found, "blob", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(secret_scan.redact(F.col("row.text"), F.col("spans")))
    return rows.withColumn("row", F.col("row").withField("text", text)).select("row.*").withColumn(
        "n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
