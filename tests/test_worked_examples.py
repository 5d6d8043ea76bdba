"""Yearly comparisons, trends and joined tables on a few made-up rows, with results worked out by hand."""

import math

from areastats.plans import crime, elections, observations, panel, unemployment
from tests.pagebuild import obs

CRIME = "Code_departement string, annee int, delinquance_nombre bigint, delinquance_taux_pour_mille double"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_year_is_compared_with_the_last_one_there_is(spark):
    table = spark.createDataFrame([("01", 2016, 0, 1.0), ("01", 2018, 10, None), ("01", 2019, 15, 4.0), ("2A", 2019, 7, 2.0)], CRIME)
    assert rows(crime.crime_year_over_year(table)) == [
        ("01", 2016, 0, None, None, None, None, None), ("01", 2018, 10, 2016, 0, 10, None, None),
        ("01", 2019, 15, 2018, 10, 5, 0.5, None), ("2A", 2019, 7, None, None, None, None, None)]


def test_rates_far_from_the_mean_of_their_area(spark):
    # Nine equal rates and one of 10 more: mean 2, deviation 3, so the last one lies 3 deviations away.
    far = [("01", 2000 + i, 1, 1.0) for i in range(9)] + [("01", 2009, 1, 11.0)]
    few = [("02", 2000, 1, 1.0), ("02", 2001, 1, 99.0), ("02", 2002, 1, None)]
    level = [("03", 2000 + i, 1, 5.0) for i in range(4)]
    assert rows(crime.crime_rate_outliers(spark.createDataFrame(far + few + level, CRIME))) == [("01", 2009, 11.0, 2.0, 3.0, 3.0)]


def test_votes_of_a_commune(spark):
    results = spark.createDataFrame(
        [("e", "01001", "01", "a", 5), ("e", "01001", "02", "a", None), ("e", "01001", None, "b", 7), ("e", "01001", "01", "a", 5),
         ("f", "01001", None, "a", None), ("e", None, "01", "a", 3), (None, "01001", "01", "a", 3)],
        "id_election string, code_commune string, code_departement string, code_bv string, voix bigint")
    assert rows(elections.commune_vote_totals(results)) == [("e", "01001", "02", 17, 2, 4), ("f", "01001", None, 0, 1, 1)]


def test_a_family_absent_from_the_election_before_had_no_share(spark):
    shares = spark.createDataFrame(
        [("01", 2011, "1", "left", 0.75), ("01", 2011, "1", "gone", 0.25), ("01", 2016, "1", "left", 0.5), ("01", 2016, "1", "new", 0.5),
         ("01", 2016, "2", "left", 1.0), ("01", 2021, "1", "left", None)],
        "code_departement string, annee int, tour string, famille_politique string, share double")
    assert rows(elections.vote_share_change_between_elections(shares)) == [
        ("01", "1", "left", 2016, 0.5, 2011, 0.75, -0.25), ("01", "1", "left", 2021, None, 2016, 0.5, None),
        ("01", "1", "new", 2016, 0.5, 2011, 0.0, 0.5)]


def test_trend_through_the_years_that_have_a_rate(spark):
    rates = [("01", 2018, 9.0), ("01", 2019, 8.0), ("01", 2021, 6.0), ("01", 2022, None), ("02", 2018, 5.0), ("02", 2019, 5.0), ("02", 2020, 5.0),
             ("03", 2018, 1.0), ("03", 2019, 2.0)]
    found = rows(unemployment.unemployment_trend_forecast(
        spark.createDataFrame(rates, "Code_departement string, annee int, taux_chomage_taux_moyen double")))
    assert [(r[0], r[1], r[4], r[5]) for r in found] == [("01", 3, 2021, 2022), ("02", 3, 2020, 2021)]
    assert all(math.isclose(a, b, abs_tol=1e-6) for a, b in zip((found[0][2], found[0][6], found[0][7], found[1][2], found[1][6]), (-1, 5, 1, 0, 5)))
    assert found[1][7] is None


def test_employed_share_counts_every_status(spark):
    def row(status, age, value, geo="2025-DEP-01"):
        fields = {"GEO": geo, "TIME_PERIOD": "2020", "SEX": "_T", "EDUC": "_T", "EMPSTA_ENQ": status, "AGE": age}
        return ("activity_status", obs(fields)["dimensions"], value)

    table = spark.createDataFrame(
        [row("1", "Y15T24", 30.0), row("99", "Y15T24", 90.0), row("31", "Y15T24", None), row("31", "Y25T54", 0.0), row("1", "Y_GE55", 5.0),
         row("33", "Y55T64", None), row("1", "Y15T24", 8.0, "2025-COM-01001"), row("1", "Y15T24", 8.0, "DEP")],
        "dataset string, fields map<string, string>, value double")
    assert rows(observations.employment_rate_by_area(table)) == [
        ("01", 2019, "Y15T24", 30.0, 120.0, 0.25), ("01", 2019, "Y25T54", 0.0, 0.0, None), ("01", 2019, "Y55T64", 0.0, None, None)]


def test_panel_keeps_areas_and_years_of_every_table(spark):
    key = "Code_departement string, annee int, "
    crimes = spark.createDataFrame([("01", 2020, 4, 0.5)], CRIME)
    rates = spark.createDataFrame([("01", 2020, 7.0), ("1", 2020, 8.0)], key + "taux_chomage_taux_moyen double")
    ages = spark.createDataFrame([("02", 2021, 1.0, 2.0, 3.0)],
                                 key + "age_moyen_entre15et24 double, age_moyen_entre25et54 double, age_moyen_plus55 double")
    incomes = spark.createDataFrame([("01", 2020, 10.0), ("01", 2020, 20.0), ("01", 2020, None), (None, 2020, 1.0), ("02", 2021, None)],
                                    key + "revenu_moyen double")
    assert rows(panel.area_year_panel(crimes, rates, ages, incomes)) == [
        ("01", 2020, 4, 0.5, 7.0, None, None, None, 15.0), ("02", 2021, None, None, None, 1.0, 2.0, 3.0, None),
        ("1", 2020, None, None, 8.0, None, None, None, None)]
    assert rows(panel.panel_coverage({"a": crimes, "b": incomes})) == [
        ("01", "a", 1, 2020, 2020), ("01", "b", 1, 2020, 2020), ("02", "b", 1, 2021, 2021)]
