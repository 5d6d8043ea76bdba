import json
import os
import tempfile

import pandas as pd
import pytest

from areastats.sources.fetch import arrow_location, fetch_urls
from areastats.sources.metadata import attach_metadata, crime_dictionary_check
from areastats.sources.sheets import cell_text, decode_workbooks


def test_landing_folders_are_named_as_spark_names_them():
    given = ["/a/b", "file:/a/b", "file:///a/b", "s3a://bucket/b", "hdfs://host/b"]
    assert [arrow_location(path) for path in given] == ["/a/b", "/a/b", "/a/b", "s3://bucket/b", "hdfs://host/b"]


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_fetch_file_urls(spark, scheme):
    src = tempfile.mkdtemp(prefix="areastats-src-")
    with open(os.path.join(src, "a.parquet"), "wb") as f:
        f.write(b"x" * 3000)
    dest = tempfile.mkdtemp(prefix="areastats-landing-")
    manifest = spark.createDataFrame([
        ("a", f"file://{src}/a.parquet", "parquet"), ("a", f"file://{src}/a.parquet", "parquet"),
        ("gone", f"file://{src}/missing.parquet", "parquet"), ("host", "https://unreachable.invalid/x", "json"),
    ], "name string, url string, format string")
    rows = {r.name: r for r in fetch_urls(manifest, scheme + dest, timeout=5).collect()}
    assert len(rows) == 3
    assert (rows["a"].status, rows["a"].n_bytes, rows["a"].error) == (200, 3000, None)
    with open(arrow_location(rows["a"].path), "rb") as f:
        assert f.read() == b"x" * 3000
    assert rows["gone"].path is None and "No such file" in rows["gone"].error
    assert rows["host"].status is None and rows["host"].error


def test_decode_with_a_custom_decoder(spark):
    folder = tempfile.mkdtemp(prefix="areastats-books-")
    # Made-up workbook content, stored as JSON so the test needs no Excel engine.
    book = {"Département": [["Titre"], [None, 1.0, 2.5], [], ["Code", "x"]], "Autre": [["y"]]}
    with open(os.path.join(folder, "book_2025T1_0.xls"), "w") as f:
        json.dump(book, f)

    def decoder(content):
        return json.loads(content)

    rows = sorted((r.sheet, r.row_idx, r.cells) for r in
                  decode_workbooks(spark, folder, decoder=decoder, sheets=["Département"]).collect())
    assert rows == [("Département", 0, ["Titre"]), ("Département", 1, [None, "1", "2.5"]),
                    ("Département", 2, []), ("Département", 3, ["Code", "x"])]
    assert cell_text(float("nan")) is None and cell_text(3.0) == "3" and cell_text("") is None


def test_dictionary_check_and_metadata(spark):
    records = spark.createDataFrame([("01", 2020, 1.0, 5)], "Code_departement string, annee int, taux double, n bigint")
    dictionary = spark.createDataFrame([
        ("Code_departement", "Code_departement", "string", "code"), ("annee", "annee", "year", "année"),
        ("taux", "Taux", "int", "rate"), ("absent", "absent", "string", "none")],
        "column_key string, nom string, type string, description string")
    got = {r.column: (r.type, r.spark_type, r.type_ok) for r in crime_dictionary_check(records, dictionary).collect()}
    assert got == {"Code_departement": ("string", "string", True), "annee": ("year", "int", True),
                   "taux": ("int", "double", False), "n": (None, "bigint", False)}
    tagged = attach_metadata(records, {"annee": {"nom": "annee", "type": "year", "description": "année"}})
    path = os.path.join(tempfile.mkdtemp(prefix="areastats-meta-"), "t")
    tagged.write.parquet(path)
    assert spark.read.parquet(path).schema["annee"].metadata["type"] == "year"


def test_scan_lookup_keeps_entry_order(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="areastats-lookup-"), "families.json")
    # Made-up lookup entries.
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"nom": "DURÉ Zoé", "famille_politique": "gauche"}, {"nom": "Dure Zoe", "famille_politique": None}], f)
    from areastats.sources.tables import scan_lookup

    rows = [tuple(r) for r in scan_lookup(spark, path, "nom string, famille_politique string").orderBy("pos").collect()]
    assert rows == [(0, "DURÉ Zoé", "gauche"), (1, "Dure Zoe", None)]


def test_scan_observation_files(spark):
    from areastats.sources.pages import scan_observation_files
    from tests.pagebuild import body, obs

    folder = tempfile.mkdtemp(prefix="areastats-responses-")
    with open(os.path.join(folder, "p1.json"), "w") as f:
        f.write(body([obs({"GEO": "2025-DEP-01"}, 5), obs({"GEO": "2025-DEP-02"}, "7")]))
    with open(os.path.join(folder, "broken.json"), "w") as f:
        f.write('{"identifier": "x", "observations": [')
    rows = sorted((r.obs_index, r.fields["GEO"], r.value) for r in scan_observation_files(spark, folder, "d").collect())
    assert rows == [(0, "2025-DEP-01", 5.0), (1, "2025-DEP-02", 7.0)]


def test_filter_and_recode(spark):
    from pyspark.sql import functions as F

    from areastats.functions.codes import recode_values
    from areastats.operators.filters import filter_matches

    df = spark.createDataFrame([("2022_pres_t1",), ("2022_legi_t1",), (None,), ("2017_pres_t2",)], "i string")
    assert filter_matches(df, "i", ["pres_t1", "pres_t2"]).count() == 2
    assert filter_matches(df, "i", r"_t1$").count() == 2
    codes = spark.createDataFrame([("1000",), ("75",), (None,)], "c string")
    assert [r[0] for r in codes.select(recode_values("c", {"1000": "2A"})).collect()] == ["2A", "75", None]
