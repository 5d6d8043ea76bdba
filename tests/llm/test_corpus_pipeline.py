"""The whole corpus pipeline over documents with odd rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from areastats.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"
# A made-up credential for the test.
SECRET = "the api_key: 123456789abc is not for you"


def write_tables(spark, folder, documents, tables):
    documents.write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")


def stages(spark, folder):
    """The result of every stage."""
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        written = run_folder(spark, "stages")
        stage(spark, docs, folder).write.parquet(written)
        found[name] = docs = spark.read.parquet(written)
    return found


def test_odd_rows_go_through_all_stages(spark, sf001, tmp_path):
    plain = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("spans", F.lit("mine"))
    story = " ".join(r.text for r in plain.where("lang = 'en' and source is not null").orderBy("doc_id").limit(3).collect())
    row = lambda i, text: (i, text, "en", "src0", len(text or ""), "mine")
    odd = [row(None, story + " nobody's words"), row(90_001, story), row(90_001, story), row(90_002, f"{story} {SECRET}"), row(90_003, None),
           row(90_004, ""), (90_005, story[::-1], None, None, None, None)]
    write_tables(spark, tmp_path, plain.unionByName(spark.createDataFrame(odd, SCHEMA)), sf001)
    found = stages(spark, str(tmp_path))
    assert [name for name, _ in corpus_pipeline.STAGES] == list(found)
    for name, docs in list(found.items())[:-1]:
        assert docs.columns == plain.columns, name
    good = Counter(r.doc_id for r in found["quality classifier"].select("doc_id").collect())
    apart = Counter(r.doc_id for r in found["n-gram Jaccard join"].select("doc_id").collect())
    assert good[90_001] == 2 and good[None] == apart[None] == 1 and apart[90_001] == 1 and apart[90_002] == 0
    assert max(n for i, n in apart.items()) == 1
    clean = found["secret scans"]
    assert clean.where("text like '%password%: %' and text not like '%[SECRET]%'").isEmpty()
    assert clean.count() == found["benchmark decontamination"].count()
    assert clean.where("spans is not null and spans != 'mine'").isEmpty()
    packed = found["packing"]
    assert packed.select("doc_id").distinct().count() == clean.select("doc_id").distinct().count()


def test_secrets_go_from_every_row_of_a_repeated_id(spark, tmp_path):
    docs = spark.createDataFrame([(1, SECRET, "en", "s", 0, "x"), (1, "other " + SECRET, "en", "s", 0, "x"), (1, "clean", "en", "s", 0, "x"),
                                  (None, SECRET, None, None, None, None)], SCHEMA)
    found = corpus_pipeline.redact_secrets(spark, docs, str(tmp_path))
    texts = sorted(r.text for r in found.collect())
    assert texts == ["clean", "other the [SECRET] is not for you", "the [SECRET] is not for you", "the [SECRET] is not for you"]
    assert found.where("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize("with_labels", [True, False])
def test_no_documents(spark, sf0001, tmp_path, with_labels):
    write_tables(spark, tmp_path, spark.createDataFrame([], SCHEMA), sf0001)
    if not with_labels:
        spark.read.parquet(f"{sf0001}/labels.parquet").limit(0).write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
    assert [docs.count() for docs in stages(spark, str(tmp_path)).values()] == [0] * 5
