"""Groups of documents whose sets of five-word shingles overlap, by a prefix-filtered similarity join.

Two sets can only reach the wanted similarity if they share one of the first
few shingles of each, whatever order all shingles are put in. With rare ones
first, few documents meet. Pairs that meet are tested by length, by the places
at which they meet, by how their remaining shingles spread, and at last exactly.

Documents of one group need not all be compared: a link between two documents
that are already known to be in one group changes nothing. So a few rounds
compare every document with one document of each set of those it meets, and only
documents still apart after that are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from areastats.llm.words import Words, map_batches, mix, slices, split_words, word_runs
from areastats.operators.graph import connected_components
from areastats.session import shared_root

SHINGLE_WORDS = 5
#: Similarity of linked documents in percent.
PERCENT = 80
#: Shingles are counted in this many classes of their hash; bounds the counts that reach the driver and executors.
#: Any order finds the same pairs, so the bound only decides how many documents meet in vain.
COUNT_BITS = 20
#: Documents whose sets need no comparison are told apart by this many bits of a hash of their doc_id.
SIEVE_BITS = 24
#: Rounds in which a document is compared with one other of those it meets.
ROUNDS = 2
#: Shingles fall in this many parts; of each part, a profile tells whether the set has an odd number.
PARTS = 1024


def _release(spark: SparkSession) -> None:
    """Free the shuffle files of finished steps, which Spark keeps until its driver next collects garbage."""
    spark.sparkContext._jvm.System.gc()


def shingle_sets(texts: pa.Array) -> tuple[list[np.ndarray], Words]:
    """The distinct shingles of each text, sorted; a shorter text is one shingle, an empty text has none."""
    words = split_words(texts, lower=True)
    names, at = words.ngrams(SHINGLE_WORDS)
    ends = np.searchsorted(at, words.first)
    sets = []
    for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
        own = names[ends[i]:ends[i + 1]]
        if 0 < b - a < SHINGLE_WORDS:
            own = word_runs(words.names[a:b], np.array([0, b - a]), b - a)[0]
        own = np.sort(own)
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return sets, words


def _shingle_counts(documents: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each class occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**COUNT_BITS, np.int64)
        for batch in slices(batches):
            for own in shingle_sets(batch.column("text"))[0]:
                np.add.at(counts, (own >> np.uint64(64 - COUNT_BITS)).astype(np.int64), 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["slot", "n"])

    table = map_batches(documents.select("text"), run, "slot long, n long").groupBy("slot").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2**COUNT_BITS, np.int64)
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counts


def _profiles(documents: DataFrame, counts: np.ndarray) -> DataFrame:
    """Each document's set size, a digest of its set, and the rarest shingles any similar document shares one of.

    ``odd`` has a bit for each part of the hash range: whether the set has an odd
    number of shingles there. Every part in which two sets differ holds a shingle
    that only one of them has.
    """
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, _ = shingle_sets(batch.column("text"))
            prefixes, digests, odd = [], [], []
            for own in sets:
                order = np.argsort(shared.value[(own >> np.uint64(64 - COUNT_BITS)).astype(np.int64)], kind="stable")
                prefixes.append(own[order[:len(own) - -(-len(own) * PERCENT // 100) + 1]].view(np.int64) if len(own) else own.view(np.int64))
                digests.append(mix(own).sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(~own), initial=0).tobytes())
                odd.append(np.packbits(np.bincount((own % np.uint64(PARTS)).astype(np.int64), minlength=PARTS) & 1).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, prefixes)]), pa.int32()),
                                             pa.array(np.concatenate([np.zeros(0, np.int64), *prefixes])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(odd, pa.list_(pa.int64())), lists], ["doc_id", "n_shingles", "digest", "odd", "prefix"])

    return map_batches(documents, run, "doc_id long, n_shingles long, digest binary, odd array<long>, prefix array<long>")


def _shingles(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """All shingles of the ``wanted`` documents.

    A sieve of fixed size leaves out other documents where their texts are read,
    so no text is shuffled. The few that pass it by chance do no harm.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(2**SIEVE_BITS))
    passed = np.zeros(2**SIEVE_BITS, bool)
    passed[wanted.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(passed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve = np.unpackbits(shared.value).astype(bool)
        for batch in slices(batches):
            batch = batch.filter(pa.array(sieve[batch.column("slot").to_numpy()]))
            sets, _ = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return map_batches(documents.select("doc_id", "text", slot.alias("slot")), run,
                       "doc_id long, shingles array<long>")


def _enough(shared: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members are similar."""
    return shared * 100 >= (a + b - shared) * PERCENT


def _may_link(a: str, b: str) -> Column:
    """Whether the profiles of two rows (``n_shingles`` and ``odd``) leave room for enough common shingles."""
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = F.aggregate(F.zip_with(f"{a}.odd", f"{b}.odd", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    return _enough((sizes[0] + sizes[1] - differing) / 2, *sizes)


def _plausible(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """The distinct ``pairs`` (src, dst) whose profiles leave room for enough common shingles."""
    a, b = profiles.alias("a"), profiles.alias("b")
    return pairs.distinct().join(a, F.col("src") == F.col("a.doc_id")).join(b, F.col("dst") == F.col("b.doc_id")).where(
        _may_link("a", "b")).select("src", "dst")


def _linked(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (src, dst) whose sets are similar; only their documents' sets are built."""
    sets = _shingles(documents, pairs.select(F.explode(F.array("src", "dst")).alias("doc_id"))).checkpoint()
    of = lambda end: sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"{end}_set"))
    return pairs.join(of("dst"), "dst").join(of("src"), "src").where(
        _enough(F.size(F.array_intersect("src_set", "dst_set")), F.size("src_set"), F.size("dst_set"))).select("src", "dst")


def _early(place: Column, size: Column) -> Column:
    """Whether a set of ``size`` must share one of the shingles up to this place with any larger set that is similar.

    A larger set needs more in common, so the smaller one of a pair may look at
    about half as many shingles: all common ones are at least this share of it.
    """
    return (size - place) * (100 + PERCENT) >= size * 2 * PERCENT


def _meetings(profiles: DataFrame) -> DataFrame:
    """Prefix shingles at which documents may meet: shingle, doc_id, size, and its place in the document's order.

    At least two documents have each, and for one of them it comes early enough.
    """
    rows = profiles.select("doc_id", F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("place", "shingle"))
    every = Window.partitionBy("shingle")
    rows = rows.withColumn("met", F.count("*").over(every)).withColumn("early", F.max(_early(F.col("place"), F.col("size"))).over(every))
    return rows.where("met > 1 and early").drop("met", "early")


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (doc_id, label) after joining the groups that ``links`` connect."""
    ends = links.join(labels.select(F.col("doc_id").alias("src"), F.col("label").alias("a")), "src").join(
        labels.select(F.col("doc_id").alias("dst"), F.col("label").alias("b")), "dst")
    edges = ends.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = connected_components(edges.select(F.explode(F.array("src", "dst")).alias("id")), edges)
    return labels.join(groups.withColumnRenamed("id", "label"), "label", "left").select(
        "doc_id", F.coalesce("component", "label").alias("label")).checkpoint()


def _leader(turn: int) -> Column:
    """The document of a shingle that the others are compared with in this round.

    The fewer rarer shingles a document has, the less it was edited and the more
    of its copies are similar to it; every other round takes any document.
    """
    chance = F.xxhash64("doc_id", F.lit(turn))
    return F.min_by(F.struct("doc_id", "label", "size"), chance if turn % 2 else F.struct("place", chance))


def _groups(meetings: DataFrame, profiles: DataFrame, documents: DataFrame) -> DataFrame:
    """The smallest doc_id of the group of every document that meets another, as ``label``."""
    labels = meetings.select("doc_id", F.col("doc_id").alias("label")).distinct().checkpoint()
    for turn in range(ROUNDS + 1):
        rows = meetings.join(labels, "doc_id")
        open_ = rows.groupBy("shingle").agg(
            F.min("label").alias("low"), F.max("label").alias("high"),
            _leader(turn).alias("leader")).where("low < high")
        rows = rows.join(open_.select("shingle", "leader"), "shingle")
        if turn < ROUNDS:
            near = (F.col("label") != F.col("leader.label")) & _enough(F.least("size", "leader.size"), F.col("size"), F.col("leader.size"))
            pairs = _plausible(rows.where(near).select(
                F.least("doc_id", "leader.doc_id").alias("src"), F.greatest("doc_id", "leader.doc_id").alias("dst")), profiles)
        else:
            pairs = _remaining_pairs(rows.drop("leader"), profiles)
        pairs = pairs.checkpoint()
        if pairs.isEmpty():
            if turn < ROUNDS and open_.isEmpty():
                break
            continue
        labels = _merge(labels, _linked(pairs, documents).checkpoint())
        _release(documents.sparkSession)
    return labels


def _remaining_pairs(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pairs of documents of different groups that share a prefix shingle and may be similar, once each.

    Most documents of a frequent shingle are in one group by now. Only those
    outside the largest group of a shingle look for partners there.
    """
    largest = rows.groupBy("shingle", "label").count().groupBy("shingle").agg(
        F.max_by("label", F.struct("count", "label")).alias("largest"))
    rows = rows.drop("size").join(largest, "shingle").join(profiles, "doc_id")
    a, b = rows.where("label != largest").alias("a"), rows.alias("b")
    size_a, size_b = F.col("a.n_shingles"), F.col("b.n_shingles")
    # At the first shingle that both have, only it and what follows it in both can be shared.
    most = F.least(size_a - F.col("a.place"), size_b - F.col("b.place"))
    early = ((size_a <= size_b) & _early(F.col("a.place"), size_a)) | ((size_b <= size_a) & _early(F.col("b.place"), size_b))
    met = ((F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") != F.col("b.label")) & early
           & _enough(most, size_a, size_b) & _may_link("a", "b"))
    ends = F.col("a.doc_id"), F.col("b.doc_id")
    return a.join(b, met).select(F.least(*ends).alias("src"), F.greatest(*ends).alias("dst")).distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) that links of at least 80 percent similarity connect.

    Returns doc_id, ``n_shingles`` (size of its set of distinct five-word
    shingles, A to Z in lower case) and ``component_id``, the smallest doc_id of
    its group. A text of fewer words is one shingle; null and empty texts have
    none and stay alone; documents with equal sets are compared as one; repeated
    rows stay; other columns are dropped.
    """
    shared_root(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    profiles = _profiles(documents, _shingle_counts(documents)).checkpoint()
    same = profiles.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"))
    firsts = profiles.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    meetings = _meetings(firsts.dropDuplicates(["doc_id"])).checkpoint()
    _release(documents.sparkSession)
    labels = _groups(meetings, profiles.select("doc_id", "n_shingles", "odd").dropDuplicates(["doc_id"]), documents)
    groups = same.join(labels.withColumnRenamed("doc_id", "first"), "first", "left").select(
        "digest", "n_shingles", F.coalesce("label", "first").alias("component_id"))
    return profiles.select("doc_id", "n_shingles", "digest").join(groups, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
