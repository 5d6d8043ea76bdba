import pytest

from areastats.operators.ordering import sort_by_code
from areastats.plans.elections import candidates_by_area_round
from areastats.plans.observations import activity_by_status_age, income_by_area_year, population_by_age_band
from areastats.sources.pages import observations
from areastats.sources.tables import ELECTION_COLUMNS
from tests.pagebuild import at, body, obs, page_log

ELECTION_SCHEMA = ", ".join(f"{c} {t}" for c, t in zip(ELECTION_COLUMNS, [
    "string"] * 9 + ["int", "bigint", "double", "double"] + ["string"] * 5))


def flat(spark, dataset, observations_list):
    return observations(page_log(spark, [("u", dataset, 1, at(1), 200, body(observations_list))]))


def age_obs(geo, year, age, value):
    return obs({"GEO": geo, "TIME_PERIOD": year, "AGE": age, "SEX": "_T", "PCS": "_T", "RP_MEASURE": "POP"}, value)


def test_population_by_age_band(spark):
    rows = [age_obs("2025-DEP-01", "2022", a, v) for a, v in [("Y15T24", 10), ("Y25T54", 40), ("Y_GE55", 30),
                                                              ("Y_GE15", 80)]]
    rows += [age_obs("2025-DEP-2A", "2022", "Y15T24", 2), age_obs("2025-DEP-2A", "2022", "Y_GE15", 9),
             age_obs("2025-DEP-971", "2022", "Y_GE15", 5), age_obs("2025-REG-84", "2022", "Y15T24", 1)]
    got = sorted(tuple(r) for r in population_by_age_band(flat(spark, "population_age", rows)).collect())
    assert got == [("01", 2022, 10.0, 40.0, 30.0), ("2A", 2022, 2.0, None, None), ("971", 2022, None, None, None)]
    dup = rows + [age_obs("2025-DEP-01", "2022", "Y15T24", 11)]
    with pytest.raises(Exception, match="duplicate"):
        population_by_age_band(flat(spark, "population_age", dup)).collect()
    bad = rows + [age_obs("2025-DEP-02", "2022A", "Y15T24", 11)]
    with pytest.raises(Exception, match="not an integer"):
        population_by_age_band(flat(spark, "population_age", bad)).collect()


def income_obs(geo, value, year="2021"):
    return obs({"GEO": geo, "TIME_PERIOD": year, "FILOSOFI_MEASURE": "MED_SL", "TPH_FISCAL": "_T",
                "UNIT_MEASURE": "EUR_YR"}, value)


def test_income_ordered(spark):
    rows = [income_obs("2025-DEP-2A", "21000"), income_obs("2025-DEP-971", "n/a"), income_obs("DEP-05", 1),
            income_obs("2025-DEP-01", 24000.5), income_obs("2025-DEP-ZZ", 3)]
    income = income_by_area_year(flat(spark, "living_standard", rows))
    ordered = sort_by_code(income, "Code_departement", ["annee", "revenu_moyen"]).orderBy("position").collect()
    assert [tuple(r) for r in ordered] == [(1, "01", 2021, 24000.5), (2, "971", 2021, None),
                                           (3, "2A", 2021, 21000.0), (4, "ZZ", 2021, 3.0), (5, None, 2021, 1.0)]


def test_candidates_worked_example(spark):
    def row(ide, dep, nom, prenom):
        return (ide, dep, nom, prenom) + (None,) * 5 + (1, 10, 1.0, 2.0) + (None,) * 5

    # Made-up candidates; two lookup entries fold alike and the later one wins.
    results = spark.createDataFrame([
        row("2022_pres_t1", "01", "DURÉ", "Zoé"), row("2022_pres_t1", "01", "DURÉ", "Zoé"),
        row("2022_pres_t1", "01", "DURE", "ZOE"), row("2022_pres_t2", "2A", "INCONNU", "Max"),
        row("2022_legi_t1", "01", "DURÉ", "Zoé"), row(None, "01", "DURÉ", "Zoé"),
        row("2022_pres_t1", "01", "SANS", None)], ELECTION_SCHEMA)
    lookup = spark.createDataFrame([(0, "DURÉ Zoé", "gauche"), (1, "Dure Zoe", "centre")],
                                   "pos bigint, nom string, famille_politique string")
    got = sorted((tuple(r) for r in candidates_by_area_round(results, lookup).collect()), key=repr)
    assert got == sorted([("01", 2021, "t1", None, None), ("01", 2021, "t1", "DURE ZOE", "centre"),
                          ("01", 2021, "t1", "DURÉ Zoé", "centre"), ("2A", 2021, "t2", "INCONNU Max", None)], key=repr)
    bad = results.union(spark.createDataFrame([row("pres_t1", "01", "A", "B")], ELECTION_SCHEMA))
    with pytest.raises(Exception, match="without a year"):
        candidates_by_area_round(bad, lookup).collect()


def activity_obs(geo, status, age, value, year="2022"):
    return obs({"GEO": geo, "TIME_PERIOD": year, "EMPSTA_ENQ": status, "AGE": age, "SEX": "_T", "EDUC": "_T",
                "FREQ": "A", "RP_MEASURE": "POP"}, value)


def test_activity_worked_example(spark):
    rows = [activity_obs("2025-DEP-01", "1", a, v) for a, v in [("Y15T24", 5), ("Y25T54", 50), ("Y55T64", 8),
                                                                ("Y15T64", 63), ("Y_GE15", 65)]]
    rows += [activity_obs("2025-DEP-01", "31", "Y55T64", 12), activity_obs("2025-DEP-01", "31", "Y_GE15", 40),
             activity_obs("2025-DEP-2B", "33", "Y15T24", 3), activity_obs("2025-DEP-2B", "99", "Y15T24", 3),
             activity_obs("DEP-05", "1", "Y15T24", 4)]
    lookup = spark.createDataFrame([(0, "1", "Actif occupé"), (1, "31", "Retraité"), (2, "31", "À la retraite")],
                                   "pos bigint, EMPSTA_ENQ string, Statut_emploi string")
    got = sorted((tuple(r) for r in activity_by_status_age(flat(spark, "activity_status", rows), lookup).collect()), key=repr)
    assert got == sorted([("01", 2021, "Actif occupé", 5.0, 50.0, 8.0), ("01", 2021, "À la retraite", 0.0, 0.0, 12.0),
                          ("2B", 2021, None, 3.0, 0.0, 0.0)], key=repr)
