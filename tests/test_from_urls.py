"""The run from URLs to silver tables, over a handful of made-up files."""

import json

import pytest

from areastats import jobs
from areastats.plans import silver
from areastats.plans.elections import candidates_by_area_round
from areastats.plans.from_urls import silver_from_source_urls
from areastats.sources.tables import ELECTION_COLUMNS, ELECTION_RESULTS, PARTY_LOOKUP, read_table, scan_lookup
from tests.pagebuild import body, obs


@pytest.fixture
def sources(spark, tmp_path):
    """Lists the files of all sources: name, url, format."""
    listed = []

    def text_file(name, content, form="json"):
        path = tmp_path / f"{name}-{len(listed)}.{form}"
        path.write_text(content, encoding="utf-8")
        listed.append((name, f"file://{path}", form))

    def table_files(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(str(tmp_path / name))
        listed.extend((name, f"file://{p}", "parquet") for p in (tmp_path / name).glob("*.parquet"))

    table_files("crime_records", [("01", 2021, 5, 1.0), ("01", 2021, None, 3.0), ("2A", 2021, 7, float("nan")), (None, 2021, 9, 1.0)],
                "Code_departement string, annee int, nombre long, taux_pour_mille double")
    result = dict.fromkeys(ELECTION_COLUMNS) | {"id_election": "2022_pres_t1", "code_departement": "01", "nom": "DURÉ", "prenom": "Zoé"}
    table_files("election_results", [tuple(result.values())] * 3, ", ".join(f"{c} string" for c in ELECTION_COLUMNS))
    lines = [["Titre"], [None], [None], ["Code", "Libellé", "T1_2021", "T2_2021"], ["1", "A", "6", "7"], [None], ["n"], ["n"], ["n"]]
    text_file("sheet_rows", "\n".join(json.dumps({"sheet": "Département", "row_idx": i, "cells": c}) for i, c in enumerate(lines)))
    text_file("party_lookup", json.dumps([{"nom": "DURE Zoe", "famille_politique": "droite"}, {"nom": "Duré Zoé", "famille_politique": "centre"}]))
    text_file("status_lookup", json.dumps([{"EMPSTA_ENQ": "1", "Statut_emploi": "En emploi"}]))
    for code, value in (("01", 10), ("02", 20)):
        text_file("population_age", body([obs({"GEO": f"2025-DEP-{code}", "TIME_PERIOD": "2021", "SEX": "_T", "PCS": "_T", "AGE": "Y15T24"}, value)]))
    text_file("living_standard", body([obs({"GEO": "2025-DEP-01", "TIME_PERIOD": "2021", "FILOSOFI_MEASURE": "MED_SL", "TPH_FISCAL": "_T", "UNIT_MEASURE": "EUR_YR"}, "20000")]))
    text_file("activity_status", body([obs({"GEO": "2025-DEP-01", "TIME_PERIOD": "2022", "SEX": "_T", "EDUC": "_T", "EMPSTA_ENQ": "1", "AGE": "Y25T54"}, 4)]))
    return listed


def frame(spark, sources):
    return spark.createDataFrame(sources, "name string, url string, format string")


def test_all_tables_come_from_the_fetched_files(spark, sources, tmp_path):
    root = str(tmp_path / "silver")
    expected = {("crime_by_area_year", "01", 2021, 1, 7.0), ("crime_by_area_year", "2A", 2021, 1, 7.0),
                ("unemployment_by_area_year", "01", 2021, 1, 6.5), ("population_by_age_band", "01", 2021, 1, 10.0),
                ("population_by_age_band", "02", 2021, 1, 20.0), ("income_by_area_year", "01", 2021, 1, 20000.0),
                ("candidates_by_area_round", "01", 2021, 1, 0.0), ("activity_by_status_age", "01", 2021, 1, 4.0)}
    for _ in range(2):
        found = [tuple(r) for r in silver_from_source_urls(frame(spark, sources), root).collect()]
        assert len(found) == len(expected) and set(found) == expected
    assert silver.read_table(spark, root, "candidates_by_area_round").first().president_sortant_famille_politique == "centre"
    assert silver.read_table(spark, root, "activity_by_status_age").first().Statut_emploi == "En emploi"


@pytest.mark.parametrize("bad", ["<html>busy</html>", None])
def test_a_source_that_cannot_be_used_leaves_the_tables(spark, sources, tmp_path, bad):
    root = str(tmp_path / "silver")
    silver_from_source_urls(frame(spark, sources), root)
    before = silver.read_table(spark, root, "income_by_area_year").inputFiles()
    path = tmp_path / "extra.json"
    if bad:
        path.write_text(bad)
    with pytest.raises(Exception, match="extra.json|not a page of observations"):
        silver_from_source_urls(frame(spark, [*sources, ("living_standard", f"file://{path}", "json")]), root)
    assert silver.read_table(spark, root, "income_by_area_year").inputFiles() == before


def test_candidates_are_equal_with_a_lookup_file(spark, sf0001, tmp_path):
    lookup = read_table(spark, sf0001, PARTY_LOOKUP)
    entries = [{"nom": r.nom, "famille_politique": r.famille_politique} for r in lookup.orderBy("pos").collect()]
    (tmp_path / "parties.json").write_text(json.dumps(entries, ensure_ascii=False), encoding="utf-8")
    from_file = scan_lookup(spark, str(tmp_path / "parties.json"), "nom string, famille_politique string")
    results = read_table(spark, sf0001, ELECTION_RESULTS)
    found, expected = (sorted(map(repr, candidates_by_area_round(results, x).collect())) for x in (from_file, lookup))
    assert found == expected


def test_stored_columns_carry_the_entries_of_their_sources(spark, sf0001, tmp_path):
    found = {(r.table, r.column): (r.nom, r.type, r.description) for r in
             jobs.silver_table_metadata(spark, sf0001, str(tmp_path / "silver")).collect()}
    entries = {r.column_key: (r.nom, r.type, r.description) for r in spark.read.parquet(f"{sf0001}/crime_dictionary.parquet").collect()}
    sources = {"delinquance_nombre": "nombre", "delinquance_taux_pour_mille": "taux_pour_mille", "annee": "annee",
               "Code_departement": "Code_departement"}
    crime = {column: entry for (table, column), entry in found.items() if table == "crime_by_area_year"}
    assert crime == {column: entries.get(source, (None, None, None)) for column, source in sources.items()}
    assert crime["delinquance_nombre"][0] and crime["delinquance_taux_pour_mille"][0]
    assert {entry for (table, _), entry in found.items() if table != "crime_by_area_year"} == {(None, None, None)}
    assert len({table for table, _ in found}) == 6
