"""Removal of unwanted and repeated text, against plain versions of the same rules."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from areastats.llm import decontamination, linear, near_duplicates, quality, repeats, secret_scan, toxicity

WORD = re.compile("[^\x20\x09-\x0D]+")


def made_up_documents() -> list[tuple[int, str | None]]:
    """Invented texts with copied passages, repeated words, copies, one-word edits, and empty ones."""
    rnd, docs = random.Random(5), []
    for i in range(80):
        words: list[str] = []
        while len(words) < 60:
            kind = rnd.randrange(4)
            if kind == 0 and docs:
                source = docs[rnd.randrange(len(docs))][1].split()
                at = rnd.randrange(len(source))
                words += source[at:at + rnd.randrange(5, 40)]
            elif kind == 1:
                words += [rnd.choice("ab")] * rnd.randrange(1, 20)
            else:
                words += [str(rnd.randrange(40)) for _ in range(8)]
        docs.append((i, " ".join(words)))
    docs += [(100 + i, text) for i, (_, text) in enumerate(docs[:10])]
    for i in range(30):
        words = docs[3][1].upper().split()
        for _ in range(i % 4):
            words[rnd.randrange(len(words))] = f"edit{rnd.random()}"
        docs.append((200 + i, "\t".join(words)))
    return docs + [(400, None), (401, ""), (402, "one"), (403, " one\n"), (404, "\x0b \r")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), "doc_id long, text string").withColumn("seeds", F.lit("clashing name"))


def test_repeats_match_a_window_by_window_search(documents):
    docs = {i: WORD.findall(t or "") for i, t in made_up_documents()}
    first: dict[tuple, int] = {}
    for i in sorted(docs):
        for k in range(len(docs[i]) - 12):
            first.setdefault(tuple(docs[i][k:k + 13]), i)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(documents).collect()}
    for i, words in docs.items():
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(k, k + 13)}
        assert found[i] == (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))


def test_groups_match_a_comparison_of_all_pairs(documents):
    sets = {}
    for i, text in made_up_documents():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_reordered_benchmark_passages_are_found(spark):
    item = [f"w{i}" for i in range(30)]
    docs = [(1, "before " + " ".join(item[15:] + ["and"] + item[:15]) + " after"), (2, " ".join(item[:9])), (3, None),
            (4, " ".join(item).upper()), (4, " ".join(item).upper()), (5, "")]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(7, " ".join(item)), (8, "w20 and"), (9, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.coverage, r.matches, r.longest) for r in found.collect()) == [
        (1, 7, 1.0, 2, 15), (4, 7, 1.0, 1, 30)]


def test_short_benchmark_items_are_found_whole(spark):
    docs = [(1, "he said Forty Two."), (2, "two forty"), (3, "forty two. forty"), (4, "a b c d"), (5, "x a b c d e")]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(1, "forty two."), (2, "a b c d"), (3, ""), (4, "a b c d e f")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.matches, r.longest) for r in found.collect()) == [
        (1, 1, 1, 2), (3, 1, 1, 2), (4, 2, 1, 4), (5, 2, 1, 4), (5, 4, 1, 5)]


def plain_tiling(item, text, least):
    """Sizes of the matches by comparing every place with every other, longest first."""
    used, taken, sizes = set(), set(), []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while (a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n]
                       and a + n not in used and b + n not in taken):
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return sizes
        used |= set(range(a, a + n))
        taken |= set(range(b, b + n))
        sizes.append(n)


def test_tiling_matches_a_place_by_place_search(monkeypatch):
    rnd = np.random.default_rng(3)
    for hits in (1, 7, 1_000_000):
        monkeypatch.setattr(decontamination, "HITS", hits)
        for letters in (1, 2, 4):
            item, text = (rnd.integers(0, letters, n).astype(np.uint64) for n in rnd.integers(0, 30, 2))
            tiles = decontamination.longest_matches(item, text, 3)
            assert [n for *_, n in tiles] == plain_tiling(item.tolist(), text.tolist(), 3)
            assert all((item[a:a + n] == text[b:b + n]).all() for a, b, n in tiles)


def test_secrets_match_a_plain_search_and_are_scanned_once(spark, tmp_path):
    # Made-up credentials for the test.
    texts = [None, "", "token: secret: abcdefghij", 'ééPASSWORD="abcdefgh1" token=a', "AKIA" + "A" * 12 + " " + "0123456789abcdef" * 3,
             "secret=secret=abcdefgh,token=0123456789abcdef0123456789abcdef"] + ["api_key: 123456789"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def plain(text):
        spans = [(m.start(), 0, m.end(), "assign") for m in re.finditer(secret_scan.RULES[0][1], text, re.A) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        return [tuple(s) for s in sorted(spans)]

    ledger = str(tmp_path / "ledger")
    for _ in range(2):
        found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan(docs, ledger).collect()}
        assert found == {i: plain(t or "") for i, t in enumerate(texts)}
    assert spark.read.parquet(ledger).count() == 6  # null and "" share a blob, and so do the last two
    red = secret_scan.scan(docs, ledger).join(docs, "doc_id").select("doc_id", secret_scan.redact(F.col("text"), F.col("spans")).alias("t"))
    assert {r.doc_id: r.t for r in red.collect()}[5] == "[SECRET],[SECRET]"


def test_secrets_of_rows_without_an_id_are_found(spark, tmp_path):
    # A made-up credential for the test.
    texts = "doc_id long, text string"
    ledger = str(tmp_path / "ledger")
    first = spark.createDataFrame([(None, "api_key: 123456789"), (None, "api_key: 123456789"), (None, None)], texts)
    assert sorted(len(r.spans) for r in secret_scan.scan(first, ledger).collect()) == [0, 1, 1]
    later = spark.createDataFrame([(5, "api_key: 123456789")], texts)
    assert [len(r.spans) for r in secret_scan.scan(later, ledger).collect()] == [1]


def test_ngrams_do_not_depend_on_the_block_size(monkeypatch):
    texts = pa.array(["one two three", None, "", "é", "a longer text " * 9, "one two three"])
    whole = linear.character_ngrams(texts, (1, 3, 6), True)
    for block in (1, 4, 7, 50):
        monkeypatch.setattr(linear, "BLOCK", block)
        cut = linear.character_ngrams(texts, (1, 3, 6), True)
        assert cut.slots.tolist() == whole.slots.tolist() and cut.first.tolist() == whole.first.tolist()


def test_classifiers_tell_held_out_documents_apart(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    good = quality.document_quality(spark, sf001).join(labels, "doc_id").agg(
        F.avg(F.when(F.col("quality") == 1, F.col("keep").cast("int"))), F.avg(F.when(F.col("quality") == 0, F.col("keep").cast("int")))).first()
    assert good[0] > 0.97 and good[1] < 0.3
    toxic = toxicity.document_toxicity(spark, sf001)
    assert toxic.where("score is null or score < 0 or score > 1").isEmpty()
    means = toxic.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("score").alias("s")).collect()
    assert {r.toxic: r.s for r in means}[1] > 5 * {r.toxic: r.s for r in means}[0]


def test_quality_is_learned_from_every_document_without_a_label(spark):
    # Made-up texts: sources with odd numbers have bad ones. Labels exist for the first 40 sources only.
    docs = spark.range(12_400).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(30).cast("long").alias("n_chars"),
        F.when(F.col("id") < 400, F.floor(F.col("id") / 10)).otherwise(40 + F.col("id") % 4_000).alias("source")).withColumn(
        "text", F.concat(F.when(F.col("source") % 2 == 1, "buy cheap pills now ").otherwise("a fine long story "), "doc_id"))
    labels = docs.where("doc_id < 400").select("doc_id", (1 - F.col("source") % 2).alias("quality"))
    docs = docs.withColumn("source", F.col("source").cast("string"))
    model = quality.train(docs, labels)
    empty = docs.select("source", "lang", "n_chars", F.lit(None).cast("string").alias("text")).distinct()
    found = {r.source: r.quality_score for r in quality.score_quality(empty.unionByName(
        empty.limit(1).withColumn("source", F.lit("unknown"))), model).collect()}
    unknown = found.pop("unknown")
    # A few sources share a slot with another one.
    right = sum(score != unknown and (score > unknown) == (int(source) % 2 == 0) for source, score in found.items())
    assert len(found) == 4_040 and right > 0.99 * 4_040


def test_ngram_tables_hold_the_same_ngrams(monkeypatch):
    texts = pa.array(["one two three", None, "", "é", "a longer text " * 9, "one two three"])
    rows = linear.character_ngrams(texts, (1, 3, 6), True)
    slots = linear.character_ngrams(texts.slice(3, 2), (1, 3), True).slots[::2]
    slots = slots[sorted({s: i for i, s in enumerate(slots.tolist())}.values())]
    for block in (4, 50, 10_000):
        monkeypatch.setattr(linear, "BLOCK", block)
        table = linear.ngram_table(texts, (1, 3, 6), True, slots)
        assert [slots[row].tolist() for row in table] == [
            [s for s in slots.tolist() if s in rows.slots[a:b]] for a, b in zip(rows.first, rows.first[1:])]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert repeats.remove_repeats(none).count() == near_duplicates.near_duplicate_groups(none).count() == 0
    assert decontamination.find_contamination(none, items).count() == 0


def test_kept_text_digest(spark, sf0001):
    row = repeats.document_repeats(spark, sf0001).where("n_removed = 0").orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").where(F.col("doc_id") == row.doc_id).first().text
    assert row.kept_sha256 == hashlib.sha256(" ".join(WORD.findall(text)).encode()).hexdigest()
