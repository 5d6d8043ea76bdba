"""Phrases whose words belong together, found by counting ever longer phrases.

Words that occur often enough are numbered, and so are the frequent phrases of
each length. A longer phrase is counted only where the phrase without its last
word and that without its first are frequent, which no frequent phrase fails.
It is counted as a pair of numbers: that of the phrase without its last word, and
that of the last word. What a stretch of text adds to the counts is thus bounded by
its own words, however many phrases are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from areastats.llm.words import map_batches, mix, text_bytes
from areastats.session import run_folder

LONGEST = 5
#: Bytes of text counted at a time; a longer piece is counted whole.
BLOCK = 16_000_000
#: The words of one language are added up in this many parts.
WORD_PARTS = 64
#: Phrases of one length are added up in this many parts, at most 65,536.
PHRASE_PARTS = 2_048
#: Phrases of one language are ranked in this many parts first.
RANK_PARTS = 64

_WORD, _BLANK, _BORDER = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BORDER
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: Ends each list of keys, so that every search in it finds a place.
_END = np.iinfo(np.int64).max


class _Block:
    """Words of a stretch of text: their numbers in a vocabulary, their piece, and their language."""

    def __init__(self, data: np.ndarray, owners: np.ndarray, ends: np.ndarray):
        """``data`` ends with a border; ``owners`` are the languages of the texts that end at ``ends``."""
        kind = _KIND[data]
        inside = np.concatenate([[False], kind == _WORD])
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        starts, stops = turns[::2], turns[1::2]
        offsets = np.concatenate([[0], np.cumsum(stops - starts)])
        letters = pa.py_buffer(data[inside[1:]].tobytes())
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), letters).dictionary_encode()
        self.vocabulary = words.dictionary
        self.words = words.indices.to_numpy().astype(np.int64)
        self.pieces = np.cumsum(kind == _BORDER, dtype=np.int32)[starts]
        self.owners = owners[np.searchsorted(ends, starts, "right")]

    def numbers(self, languages: list[str], frequent: pa.Array) -> np.ndarray:
        """The place of each word among the frequent ones of its language, or -1."""
        every = max(len(self.vocabulary), 1)
        which, distinct = pd.factorize(self.owners * np.int64(every) + self.words)
        labels = _labels(pa.array(languages, pa.large_string()).take(pa.array(distinct // every)), self.vocabulary.take(pa.array(distinct % every)))
        return pc.index_in(labels, value_set=frequent).fill_null(-1).to_numpy().astype(np.int64)[which]


def _labels(languages: pa.Array, words: pa.Array) -> pa.Array:
    """Languages and words as one text; words have no spaces, so no two pairs look the same."""
    return pc.binary_join_element_wise(languages, words, pa.scalar(" ", pa.large_string()))


def _next_border(data: np.ndarray, end: int) -> int:
    """The first place from ``end`` on that follows a border, at last the end of the data."""
    while end < len(data):
        found = np.flatnonzero(_KIND[data[end - 1:end + 65_535]] == _BORDER)
        if len(found):
            return end + int(found[0])
        end = min(end + 65_536, len(data))
    return end


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Block, list[str]]]:
    """Blocks of the batches' texts with the names of their languages, cut only where a piece ends."""
    for batch in batches:
        languages = pc.dictionary_encode(batch.column("lang"))
        owners = languages.indices.to_numpy()
        texts = batch.column("text").cast(pa.large_string())
        data, ends = text_bytes(pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())))
        begin = 0
        while begin < len(data):
            left = len(data) - begin
            end = _next_border(data, begin + -(-left // -(-left // BLOCK)))
            yield _Block(_LOWER[data[begin:end]], owners, ends[1:] - begin), languages.dictionary.to_pylist()
            begin = end


def _word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs: lang, word, n.

    Each block sends its words in a few parts, joined by spaces, with their counts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, languages in _blocks(batches):
            every = max(len(block.vocabulary), 1)
            part = (pd.util.hash_array(block.vocabulary.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(WORD_PARTS)).astype(np.int64)
            key, counts = np.unique((block.owners * np.int64(WORD_PARTS) + part[block.words]) * every + block.words, return_counts=True)
            heads, borders = _runs(key // every)
            following = pa.ListArray.from_arrays(borders, block.vocabulary.take(pa.array(key % every)).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(languages, pa.string()).take(pa.array(heads // WORD_PARTS)), pa.array(heads % WORD_PARTS, pa.int32()),
                 pc.binary_join(following, " "), pa.ListArray.from_arrays(borders, pa.array(counts, pa.int32()))],
                ["lang", "part", "words", "counts"])

    dealt = map_batches(documents, run, "lang string, part int, words string, counts array<int>").repartition("lang", "part")
    counters = F.arrays_zip(F.split("words", " ").alias("word"), F.col("counts").alias("n"))
    return dealt.select("lang", "part", F.inline(counters).alias("word", "n")).groupBy("lang", "part", "word").agg(F.sum("n").alias("n")).drop("part")


def _runs(values: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The value of each run of equal values, and where the runs begin and the last ends."""
    begins = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[begins], pa.array(np.append(begins, len(values)), pa.int32())


def _longer_phrases(block: _Block, words: np.ndarray, count: int, known_keys: list[np.ndarray]) -> np.ndarray:
    """Keys of the phrases in a block that are one word longer than the longest known ones and may be frequent.

    ``words`` has the numbers of the block's words, of which there are ``count``.
    The key of a phrase is the number of the phrase without its last word, times
    ``count``, plus the number of that word; its own number is the place of its
    key in the sorted ``known_keys`` of its length.
    """
    known = words
    for size, keys in enumerate([*known_keys, None], 2):
        places = max(len(known) - 1, 0)
        at = np.flatnonzero((known[:-1] >= 0) & (known[1:] >= 0) & (block.pieces[:places] == block.pieces[size - 1:]))
        found = known[at] * count + words[at + size - 1]
        if keys is None:
            return found
        number = np.searchsorted(keys, found)
        known = np.full(places, -1)
        known[at] = np.where(keys[number] == found, number, -1)


def _phrase_counts(documents: DataFrame, shared: Broadcast) -> DataFrame:
    """How often each phrase occurs that is one word longer than the longest known ones: key, n.

    Takes the frequent words and the keys of frequent phrases of each length.
    Each block sends its distinct phrases and their counts in a fixed number of
    parts, so that it sends no more than it has words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known_keys = shared.value
        labels = _labels(frequent["lang"], frequent["word"])
        for block, languages in _blocks(batches):
            key, counts = np.unique(_longer_phrases(block, block.numbers(languages, labels), len(labels), known_keys), return_counts=True)
            part = (mix(key.astype(np.uint64)) % np.uint64(PHRASE_PARTS)).astype(np.uint16)
            order = np.argsort(part, kind="stable")
            heads, borders = _runs(part[order])
            yield pa.RecordBatch.from_arrays(
                [pa.array(heads, pa.int32()), pa.ListArray.from_arrays(borders, pa.array(key[order], pa.int64())),
                 pa.ListArray.from_arrays(borders, pa.array(counts[order], pa.int32()))], ["part", "keys", "counts"])

    dealt = map_batches(documents, run, "part int, keys array<long>, counts array<int>").repartition("part")
    return dealt.select("part", F.inline(F.arrays_zip("keys", "counts")).alias("key", "n")).groupBy("part", "key").agg(F.sum("n").alias("n")).drop("part")


def _spelled(phrases: DataFrame, shared: Broadcast) -> DataFrame:
    """Phrases (key, n) in words: lang, prefix, word, n, key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known_keys = shared.value
        for batch in batches:
            number, words = batch.column("key").to_numpy(), []
            for keys in [None, *reversed(known_keys)]:
                key = number if keys is None else keys[number]
                number, last = np.divmod(key, len(frequent))
                words.insert(0, frequent["word"].take(pa.array(last)))
            prefix = pc.binary_join_element_wise(frequent["word"].take(pa.array(number)), *words[:-1], pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays(
                [frequent["lang"].take(pa.array(number)).cast(pa.string()), prefix.cast(pa.string()), words[-1].cast(pa.string()),
                 batch.column("n"), batch.column("key")], ["lang", "prefix", "word", "n", "key"])

    return map_batches(phrases, run, "lang string, prefix string, word string, n long, key long")


def count_phrases(documents: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Counts of phrases of up to five words that occur at least ``least`` times, and of all words, for each language.

    Takes text and lang. Returns (lang, prefix, word, n), where n counts how
    often the word follows the prefix, and (lang, n).
    """
    spark = documents.sparkSession
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    folder = run_folder(spark, "phrase-counts")
    # All words make up the total, not only the frequent ones.
    _word_counts(documents).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    words.groupBy("lang").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/totals")
    words = words.where(F.col("n") >= least)
    table = words.select("lang", "word").toArrow()
    frequent = pa.RecordBatch.from_pydict({k: table[k].cast(pa.large_string()).combine_chunks() for k in ("lang", "word")})
    counts, known_keys = words.select("lang", F.lit("").alias("prefix"), "word", "n"), []
    for size in range(2, LONGEST + 1):
        shared = spark.sparkContext.broadcast((frequent, known_keys))
        _spelled(_phrase_counts(documents, shared).where(F.col("n") >= least), shared).write.parquet(f"{folder}/phrases/size={size}")
        found = spark.read.parquet(f"{folder}/phrases/size={size}")
        counts = counts.unionByName(found.drop("key"))
        known_keys = [*known_keys, np.append(np.sort(found.select("key").toArrow()["key"].to_numpy()), _END)]
    return counts, spark.read.parquet(f"{folder}/totals")


def _joined(prefix: str, word: str) -> Column:
    return F.when(F.col(prefix) == "", F.col(word)).otherwise(F.concat_ws(" ", prefix, word))


def _whole_phrases(counts: DataFrame) -> DataFrame:
    """The phrases that no longer one covers whenever they occur: lang, phrase, a.

    It is enough to look at longer phrases of one more word: if a still longer
    one occurs as often, so does the one between.
    """
    phrases = counts.where("prefix != ''").select("lang", _joined("prefix", "word").alias("phrase"), F.col("n").alias("a"))
    without_first = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    inner = counts.where("prefix != ''").select("lang", F.col("prefix").alias("phrase"), "n").unionByName(
        phrases.select("lang", without_first.alias("phrase"), F.col("a").alias("n")))
    longest = inner.groupBy("lang", "phrase").agg(F.max("n").alias("covered"))
    return phrases.join(longest, ["lang", "phrase"], "left").where("covered is null or covered < a").drop("covered")


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: l and r, how often the two parts occur, and score."""
    known = counts.select("lang", _joined("prefix", "word").alias("part"), "n")
    spaces = F.size(F.split("phrase", " ")) - 1
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), spaces))).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' ')))").alias("right"))
    cuts = cuts.join(known.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        known.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")
    # Products of three counts may need more than 64 bits.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(documents: DataFrame, least: int = 100, most: int = 2_000) -> DataFrame:
    """The ``most`` phrases of two to five words of each language whose words most often stand together.

    Takes text and lang (null: ``und``) and counts phrases, A to Z in lower
    case, within pieces between punctuation marks and line ends, at least
    ``least`` of each. ``score`` is 1,000 times how much more often the phrase
    occurs than its two parts would by chance, at the cut where that is least.
    Phrases that a longer one always covers are left out. Null and empty texts
    have no words; repeated rows count each time; an empty table gives no rows.
    """
    counts, totals = count_phrases(documents, least)
    found = _scored(_whole_phrases(counts), counts, totals)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return best.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language of all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
