"""Phrases against counts of every run of words in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from areastats.llm import phrases

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain(docs, least, most):
    n, f = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = defaultdict(list)
    longer = [p for p, a in f.items() if a >= least and len(p) > 3]
    for (lang, *words), a in f.items():
        if a < least or len(words) < 2 or any(
                q[0] == lang and len(q) > len(words) + 1 and f[q] >= a
                and any(list(q[i:i + len(words)]) == words for i in range(1, len(q) - len(words) + 1)) for q in longer):
            continue
        cuts = [(1000 * a * n[lang] // (f[(lang, *words[:k])] * f[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), f[(lang, *words[:k])], f[(lang, *words[k:])]))
    return sorted((lang, i, phrase.decode(), -a, l, r, n[lang], -score)
                  for lang, rows in found.items() for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1))


def made_up_texts():
    """Invented texts of few words, with fixed phrases, repeated words, odd spacing, and empty ones."""
    rnd, docs = random.Random(11), []
    for i in range(300):
        parts = []
        for _ in range(rnd.randrange(1, 40)):
            parts.append(rnd.choice(["New York City hall", "na na na", "É b", "the", "of the", "état", "ÉTAT", "x\ty", "a", "\U0001F600", str(rnd.randrange(30))]))
            parts.append(rnd.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "?!"]))
        docs.append((rnd.choice(["en", "fr", None, "und"]), "".join(parts)))
    return docs + [("en", None), ("en", ""), (None, " \n.\t"), ("de", "one"), ("fr", "la la " * 3_000), ("fr", "la la " * 3_000)]


@pytest.mark.parametrize("block", [50, 8_000_000])
@pytest.mark.parametrize("least, most", [(8, 2_000), (30, 12)])
def test_phrases_match_plain_counts(spark, monkeypatch, block, least, most):
    monkeypatch.setattr(phrases, "BLOCK", block)
    frame = spark.createDataFrame([(*d, 1, "clash") for d in made_up_texts()], "lang string, text string, n int, phrase string").repartition(3)
    assert sorted(map(tuple, phrases.collocations(frame, least, most).collect())) == plain(made_up_texts(), least, most)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_rows_sent_do_not_grow_with_the_number_of_frequent_words(spark, monkeypatch):
    sent, plainly = spark.sparkContext.accumulator(0), phrases.map_batches

    def counted(frame, run, schema):
        def run_and_count(batches):
            for batch in run(batches):
                sent.add(len(batch))
                yield batch

        return plainly(frame, run_and_count, schema)

    monkeypatch.setattr(phrases, "map_batches", counted)
    # Made-up texts: each has all the words once, in an order of its own, so words are frequent and phrases are not.
    words, rnd = [f"w{i}" for i in range(20_000)], random.Random(5)
    texts = [("en", " ".join(rnd.sample(words, len(words)))) for _ in range(4)]
    frame = spark.createDataFrame(texts, "lang string, text string").repartition(4)
    assert phrases.collocations(frame, 4).collect() == []
    assert 0 < sent.value < 10_000


def test_scores_may_pass_64_bits(spark):
    counts = spark.createDataFrame([("en", "", "a", 10**10), ("en", "", "b", 10**10), ("en", "a", "b", 10**10 - 1)],
                                   "lang string, prefix string, word string, n long")
    found = phrases._scored(phrases._whole_phrases(counts), counts, spark.createDataFrame([("en", 10**13 + 7)], "lang string, n long"))
    assert found.first().score == 1000 * (10**10 - 1) * (10**13 + 7) // 10**20
