"""Secrets in texts, found once per distinct text and rule version and kept in a ledger.

Every version of a file is addressed by the SHA-256 of its text (its blob).
The ledger remembers which blobs were scanned under which version of the rules,
so a run scans only what is new and joins findings back to all places of a blob.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from areastats.session import run_folder

#: Kind, pattern, and the group that must have the given least length for a match to count.
#: Runs of hexadecimal digits and access keys need no later check: only a long enough run matches.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
RULE_VERSION = "1"

LEDGER = "blob string, rule_version string, spans array<struct<start: int, place: int, end: int, kind: string>>"


def find_spans(blobs: DataFrame) -> DataFrame:
    """Spans of all rules in each text of ``blobs`` (blob, text), for blobs that have any.

    A text is split at a rule's matches; the lengths of what lies between and
    of the matches themselves, summed up in order, give each match's place in
    characters.
    """
    found = None
    for place, (kind, pattern, group, least) in enumerate(RULES):
        rule = F.lit(pattern)
        texts = blobs.where(F.col("text").rlike(pattern))
        matches = F.arrays_zip(
            F.transform(F.split("text", pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all("text", rule, F.lit(0)), F.length).alias("size"),
            F.transform(F.regexp_extract_all("text", rule, F.lit(group)), F.length).alias("checked"))
        rows = texts.select("blob", F.posexplode(matches).alias("at", "m")).select("blob", "at", "m.gap", "m.size", "m.checked")
        end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob").orderBy("at"))
        rows = rows.where("size is not null").withColumn("end", end.cast("int")).where(F.col("checked") >= least)
        rows = rows.select("blob", F.struct((F.col("end") - F.col("size")).alias("start"), F.lit(place).alias("place"),
                                            "end", F.lit(kind).alias("kind")).alias("span"))
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def blob_of(text: Column) -> Column:
    """The address of a text, by which the ledger knows it; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan(documents: DataFrame, ledger: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Findings of every document, scanning only blobs that ``ledger`` does not know for the current rules.

    ``ledger`` is a folder on storage that all executors share; it is created
    when it does not exist. Returns ``key``, ``blob`` and ``spans`` (start, rule
    place, end, kind; by start, end exclusive, in characters), an empty array
    where nothing was found. A null text counts as empty; documents with equal
    texts, repeated rows and rows without a key among them, share one blob; other
    columns are dropped.
    """
    spark = documents.sparkSession
    versions = documents.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "blob", blob_of(F.col("text")))
    # The ledger must exist before it can be read; writing no rows creates it.
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
    # One document stands for each new blob. Only ids and digests are grouped; its text then moves once, by its own key.
    new = versions.groupBy("blob").agg(F.min("_key").alias("_first")).join(known.select("blob"), "blob", "left_anti")
    stands_in = (versions["blob"] == new["blob"]) & versions["_key"].eqNullSafe(new["_first"])
    texts = versions.join(new, stands_in, "left_semi").dropDuplicates(["_key", "blob"])
    scanned = new.select("blob").join(find_spans(texts), "blob", "left")
    scanned.select("blob", F.lit(RULE_VERSION).alias("rule_version"), "spans").write.mode("append").parquet(ledger)

    findings = spark.read.schema(LEDGER).parquet(ledger).where(
        (F.col("rule_version") == RULE_VERSION) & F.col("spans").isNotNull()).dropDuplicates(["blob"])
    return versions.select(F.col("_key").alias(key), "blob").join(findings.select("blob", "spans"), "blob", "left").select(
        key, "blob", F.coalesce("spans", F.array().cast(findings.schema["spans"].dataType)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every stretch covered by spans replaced by ``mark``."""
    merged = F.aggregate(
        spans, F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1),
                     F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                                      F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))))
    begins = F.concat(F.array(F.lit(0)), merged["end"])
    stops = F.concat(merged["start"], F.array(F.length(text)))
    kept = F.zip_with(begins, stops, lambda a, b: F.substring(text, a + 1, b - a))
    return F.when(F.size(spans) > 0, F.array_join(kept, mark)).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Number and places of the secrets of each kind in every document.

    With the ``ledger`` folder of earlier runs only new texts are scanned;
    without one, the run starts a ledger of its own.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan(documents, ledger or run_folder(spark, "secret-ledger"))
    kinds = F.col("spans.kind")
    counts = [F.size(kinds).cast("long") - F.size(F.array_remove(kinds, kind)) for kind, *_ in RULES]
    counts = [n.alias(f"n_{kind}") for n, (kind, *_) in zip(counts, RULES)]
    spans = span_list(F.col("spans"))
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
