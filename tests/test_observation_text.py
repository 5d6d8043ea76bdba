"""Texts of numeric fields, field names that differ only in case, and years that are not numbers."""

import pytest
from pyspark.sql import functions as F

from areastats.plans.observations import activity_by_status_age, income_by_area_year, population_by_age_band
from areastats.sources import pages
from tests.pagebuild import at, body, obs, page_log


def one_page(spark, text, dataset="d"):
    return page_log(spark, [("u", dataset, 1, at(1), 200, text)])


def test_fields_keep_the_text_of_numbers(spark):
    # Made-up observations; the numbers are written in ways that a parser would change.
    text = ('{"identifier": "a 1.50", "title": {"fr": "7.0"}, "observations": [{"dimensions": {"A": 1.50, "B": 1e3, "C": -0.0, "D": "2.50",'
            ' "E": "x\\\\\\" 3.0", "F": true, "G": null, "H": 123456789012345678901234567890}, "attributes": {"A": 10.00},'
            ' "measures": {"OBS_VALUE_NIVEAU": {"value": 12.50}}}, {"dimensions": {}, "measures": {"OBS_VALUE_NIVEAU": {"value": -1E+2}}}]}')
    rows = sorted(pages.observations(one_page(spark, text)).collect(), key=lambda r: r.obs_index)
    assert rows[0].fields == {"A": "10.00", "B": "1e3", "C": "-0.0", "D": "2.50", "E": 'x\\" 3.0', "F": "true", "G": None,
                              "H": "123456789012345678901234567890"}
    assert [r.value for r in rows] == [12.5, -100.0]


def test_nested_fields_keep_their_json(spark):
    text = '{"identifier": "a", "title": {"fr": "t"}, "observations": [{"dimensions": {"A": {"b": 5}, "C": [1, "2"]}, "measures": {}}]}'
    assert pages.observations(one_page(spark, text)).first().fields == {"A": '{"b":5}', "C": '[1,"2"]'}


def test_a_long_page_without_numbers_is_read(spark):
    rows = [obs({"GEO": f"DEP\\{'x' * 5}", "T": None}, "n/a") for _ in range(20_000)] + [obs({"N": 1.0}, 2)]
    found = pages.observations(one_page(spark, body(rows)))
    assert found.count() == 20_001 and found.where("value = 2").first().fields == {"N": "1.0"}


def test_field_names_that_differ_in_case_stay_apart(spark, tmp_path):
    log = one_page(spark, body([obs({"GEO": "a", "Geo": "b", "geo": "c", "Geo_2": "d", "value": "e", "Value": "f", "field_value": "g"}, 1)]))
    wide = pages.observations_as_columns(pages.observations(log))
    wide.write.parquet(str(tmp_path / "wide"))
    row = spark.read.parquet(str(tmp_path / "wide")).first()
    assert len({c.lower() for c in wide.columns}) == len(wide.columns) == 4 + 7
    assert (row["GEO"], row["Geo_2"], row["field_value"]) == ("a", "d", "g")
    assert sorted(v for c, v in row.asDict().items() if c not in ("url", "obs_index", "dataset", "value")) == list("abcdefg")


@pytest.mark.parametrize("job, dataset, fields", [
    (income_by_area_year, "living_standard", {"FILOSOFI_MEASURE": "MED_SL", "TPH_FISCAL": "_T", "UNIT_MEASURE": "EUR_YR"}),
    (population_by_age_band, "population_age", {"SEX": "_T", "PCS": "_T", "AGE": "Y15T24"})])
@pytest.mark.parametrize("year", ["20x1", None, "2021\n"])
def test_a_bad_year_stops_every_read(spark, job, dataset, fields, year):
    rows = job(pages.observations(one_page(spark, body([obs({"GEO": "2025-DEP-01", "TIME_PERIOD": year, **fields}, 1)]), dataset)))
    for read in (rows.count, rows.select("Code_departement").collect, rows.collect):
        with pytest.raises(Exception, match="TIME_PERIOD is not an integer"):
            read()


def test_a_year_that_no_job_reads_stops_nothing(spark):
    log = one_page(spark, body([obs({"GEO": "2025-REG-01", "TIME_PERIOD": "bad"}, 1)]), "activity_status")
    labels = spark.createDataFrame([(1, "1", "x")], "pos long, EMPSTA_ENQ string, Statut_emploi string")
    assert activity_by_status_age(pages.observations(log).where(F.lit(True)), labels).count() == 0
