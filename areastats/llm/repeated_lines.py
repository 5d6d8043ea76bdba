"""Removal of lines that many documents repeat, such as menus, licences and notices.

Lines are told apart by two 64-bit hashes of their key, so no text is shuffled
to count them. All steps are DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.session import run_folder

SPACE = " \t\n\x0b\f\r"
#: Shorter keys never lose their lines.
SHORTEST_KEY = 20
#: Keys found in as many documents lose their lines in all of them but the last.
MOST_DOCUMENTS = 3
#: A key that makes up more than one in this many of all repeated lines is joined in as many parts.
PARTS = 500


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A to Z in lower case."""
    key = F.btrim(line, F.lit(SPACE))
    is_ascii = F.octet_length(key) == F.char_length(key)
    return F.when(is_ascii, F.lower(key)).otherwise(F.translate(key, ascii_uppercase, ascii_lowercase))


def _keyed_lines(documents: DataFrame) -> DataFrame:
    """Where each line with a long enough key stands, and the hashes of its key."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    long = lines.where(F.char_length(F.btrim("line", F.lit(SPACE))) >= SHORTEST_KEY)
    key = line_key(F.col("line"))
    return long.select("doc_id", "text_hash", "place", F.xxhash64(key).alias("key"), F.xxhash64(F.lit(1), key).alias("second"))


def _lines_to_drop(documents: DataFrame) -> DataFrame:
    """The places of the lines that each text loses, in ascending order."""
    lines = _keyed_lines(documents)
    folder = run_folder(documents.sparkSession, "repeated-lines")
    lines.groupBy("key", "second").agg(
        F.count_distinct("doc_id").alias("documents"), F.count("*").alias("lines"), F.max("doc_id").alias("last")).where(
        F.col("documents") >= MOST_DOCUMENTS).write.parquet(folder)
    repeated = documents.sparkSession.read.parquet(folder)
    total = repeated.agg(F.sum("lines")).first()[0] or 0
    # Fewer than PARTS keys can each make up more than one in PARTS of the lines, so these few are broadcast.
    common = repeated.where(F.col("lines") * PARTS > total).select("key", "second", F.lit(True).alias("common"))
    part = F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(0)
    parts = F.when(F.col("lines") * PARTS > total, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    lines = lines.join(F.broadcast(common), ["key", "second"], "left").withColumn("part", part.cast("int"))
    repeated = repeated.select("key", "second", "last", F.explode(parts).alias("part"))
    return lines.join(repeated, ["key", "second", "part"]).where("doc_id < last").groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("place")).alias("dropped"))


def _without(text: Column, dropped: Column) -> Column:
    """The lines of a text between the dropped ones, each run of them copied at once."""
    lines = F.split(text, "\n")
    borders = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))

    def join(x: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(x["borders"]) - 2), lambda i: F.slice(
            x["lines"], x["borders"][i] + 2, x["borders"][i + 1] - x["borders"][i] - 1))
        return F.array_join(F.flatten(runs), "\n")

    # The lambda holds both arrays, so they are made once for a text and not once for a run.
    return F.transform(F.array(F.struct(lines.alias("lines"), borders.alias("borders"))), join)[0]


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Drop lines whose key stands in at least three documents, except in the one with the largest doc_id.

    Takes doc_id and text, and returns one row for each of theirs: doc_id,
    ``text`` (the lines left, joined), ``n_lines`` (before dropping) and
    ``n_dropped``; other columns are dropped. A null or empty text is one empty
    line. Repeated rows of one doc_id count as one document and lose the same
    lines. Rows without doc_id count for no key and keep all lines.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    documents = documents.withColumn("text_hash", F.xxhash64("text"))
    found = documents.join(_lines_to_drop(documents), ["doc_id", "text_hash"], "left")
    return found.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("dropped"))).alias("text"),
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and the SHA-256 of what it keeps."""
    kept = drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
