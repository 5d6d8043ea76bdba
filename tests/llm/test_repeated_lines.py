"""Removal of repeated lines against a line-by-line version of the same rule."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from areastats.llm import repeated_lines

SPACE = " \t\n\x0b\f\r"
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
LONG = "All rights reserved by the ÉDITOR"


def plain(docs):
    """(n_lines, n_dropped, text) of each row."""
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20 and doc_id is not None:
                holders[key(line)].add(doc_id)
    found = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        found.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=repr)


def found_by_operator(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("lines", F.lit("clashing name")).withColumn("key", F.lit(1))
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in repeated_lines.drop_repeated_lines(frame).collect()), key=repr)


def test_lines_match_a_plain_version(spark):
    docs = [(1, f"a\n{LONG}\nb\n\n{LONG.lower().replace('É', 'é')}"), (2, f"\t{LONG} \x0b\n"), (3, f"{LONG}\n{LONG}"), (9, f"x\r\n {LONG.replace('ALL', 'all')}\r"),
            (4, None), (5, ""), (6, "\n\n"), (7, "short line\n" * 3), (8, "short line\nshort line"), (10, "short line"),
            (11, "exactly twenty chars"), (12, "EXACTLY twenty chars"), (13, "exactly twenty chars\n"),
            (14, "only two have this long line"), (15, "only two have this long line"),
            (16, "repeated rows count once"), (16, "repeated rows count once"), (17, "repeated rows count once"), (17, "another text\nrepeated rows count once"),
            (None, LONG), (None, LONG), (20, "\n".join([LONG] * 5_000 + [f"line number {i} of a long text" for i in range(5_000)])),
            (21, LONG)]
    assert found_by_operator(spark, docs) == plain(docs)


def test_common_lines_are_dropped_everywhere(spark):
    docs = [(i, f"{LONG}\nowner {i % 700} of this line is not unique\n{i}") for i in range(3_000)]
    assert found_by_operator(spark, docs) == plain(docs)


def test_no_documents(spark):
    assert found_by_operator(spark, []) == []


def test_all_documents_of_a_folder(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    found = repeated_lines.documents_without_repeated_lines(spark, sf0001).collect()
    assert sorted(map(tuple, found)) == [(i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in sorted(plain(docs))]
