"""Votes beside area figures, and estimated crime counts, on made-up rows and against plain versions."""

from collections import defaultdict

import pytest

from areastats import jobs
from areastats.plans import crime, profiles
from areastats.sources.pages import observations
from areastats.sources.tables import ELECTION_COLUMNS
from tests.pagebuild import at, body, obs, page_log


def results(spark, rows):
    """Result rows from (id_election, code_commune, nom, prenom, voix)."""
    filled = [tuple({**dict.fromkeys(ELECTION_COLUMNS), "id_election": e, "code_departement": "01", "code_commune": c, "nom": n, "prenom": p,
                     "voix": v}.values()) for e, c, n, p, v in rows]
    return spark.createDataFrame(filled, ", ".join(f"{c} {'long' if c == 'voix' else 'string'}" for c in ELECTION_COLUMNS))


def test_votes_by_income_decile(spark):
    income = lambda code, year, value: obs({"GEO": f"2025-IRIS-{code}0001", "TIME_PERIOD": year, "FILOSOFI_MEASURE": "MED_SL",
                                            "TPH_FISCAL": "_T", "UNIT_MEASURE": "EUR_YR"}, value)
    page = body([income("00001", "2021", 10), income("00001", "2021", 30), income("00002", "2021", 20), income("00003", "2021", 99),
                 income("00004", "2021", "n/a"), income("00005", "2020", 1), income("00006", "2021", 50)])
    found = profiles.vote_share_by_income_decile(
        results(spark, [("2022_pres_t1", "00001", "A", "a", 3), ("2022_pres_t1", "00001", "A", "a", 3), ("2022_pres_t1", "00002", "B", "b", 4),
                        ("2022_pres_t1", "00003", "B", None, None), ("2022_pres_t1", "00004", "A", "a", 9), ("2022_pres_t1", "00005", "A", "a", 9),
                        ("2022_legi_t1", "00006", "A", "a", 9), ("2022_pres_t2", "00002", "Á", "A", 1)]),
        spark.createDataFrame([(0, "A a", "gauche"), (1, "C c", "droite")], "pos long, nom string, famille_politique string"),
        observations(page_log(spark, [("u", "living_standard", 1, at(1), 200, page)])))
    assert sorted(map(tuple, found.collect()), key=repr) == [
        (2021, "t1", 1, "gauche", 6, 0.6, 2), (2021, "t1", 1, "inconnu", 4, 0.4, 2), (2021, "t1", 7, "inconnu", 0, None, 1),
        (2021, "t2", 1, "gauche", 1, 1.0, 2)]


def test_profiles_keep_areas_without_figures(spark):
    winners = spark.createDataFrame([("01", 2021, "t1", "a a"), ("01", 2021, "t2", "b b"), ("ZZ", 2021, "t1", "a a")],
                                    "code_departement string, annee int, tour string, candidat_folded string")
    panel = spark.createDataFrame([("01", 2021, 5), ("01", 2020, 6)], "Code_departement string, annee int, delinquance_nombre long")
    activity = spark.createDataFrame([("01", 2021, "1", 1.0, 2.0, 0.0), ("01", 2021, "36", 4.0, 5.0, 6.0)],
                                     "Code_departement string, annee int, EMPSTA_ENQ string, population_active_entre15et24 double, "
                                     "population_active_entre25et54 double, population_active_entre55et64 double")
    parties = spark.createDataFrame([(0, "A A", "gauche")], "pos long, nom string, famille_politique string")
    rows = {(r.code_departement, r.tour): r for r in profiles.presidential_area_profiles(winners, parties, panel, activity).collect()}
    assert len(rows) == 3 and rows["01", "t1"].famille_politique == "gauche" and rows["01", "t2"].famille_politique is None
    for tour in ("t1", "t2"):
        r = rows["01", tour]
        assert (r.delinquance_nombre, r.statut_1_entre25et54, r.statut_1_entre55et64, r.statut_36_entre55et64, r.statut_31_entre15et24) == (5, 2.0, 0.0, 6.0, None)
    assert rows["ZZ", "t1"].delinquance_nombre is None and rows["ZZ", "t1"].famille_politique == "gauche"


def test_profiles_of_the_raw_tables(spark, sf0001):
    found = jobs.presidential_area_profiles(spark, sf0001)
    winners = {tuple(r)[:4] for r in jobs.winner_by_area_round(spark, sf0001).collect()}
    assert {tuple(r)[:4] for r in found.collect()} == winners and found.count() == len(winners)
    panel = {(r.Code_departement, r.annee): r for r in jobs.area_year_panel(spark, sf0001).collect()}
    for r in found.collect():
        p = panel.get((r.code_departement, r.annee))
        assert r.income_mean == (p and p.income_mean) and r.delinquance_nombre == (p and p.delinquance_nombre)


def errors(spark, rows):
    """Mean absolute errors of the estimates and of the naive guess over known cells, by a plain reading of the rows."""
    cells = defaultdict(list)
    for r in {tuple("nan" if x != x else x for x in r) for r in rows.where("Code_departement is not null").collect()}:
        r = dict(zip(rows.columns, r))
        cells[r["Code_departement"], r["annee"], r["indicateur"], r["unite_de_compte"]].append((r["nombre"], r["insee_pop"]))
    count = {k: None if any(n is None for n, _ in v) else sum(n for n, _ in v) for k, v in cells.items()}
    people = {k: max(p for _, p in v) for k, v in cells.items()}
    total = defaultdict(lambda: [0, 0])
    for k, n in count.items():
        if n is not None:
            total[k[2:]] = [total[k[2:]][0] + n, total[k[2:]][1] + people[k]]
    found = {tuple(r)[:4]: r for r in crime.estimate_suppressed_counts(rows).collect()}
    assert set(found) == set(count) and all(found[k].nombre == n for k, n in count.items())
    own, naive = [], []
    for k, n in count.items():
        others = total[k[2:]][1] - (people[k] if n is not None else 0)
        assert (found[k].estimate is None) == (others == 0) and (others == 0 or found[k].estimate >= 0)
        if n is not None and others:
            own.append(abs(found[k].estimate - n))
            naive.append(abs(people[k] * (total[k[2:]][0] - n) / others - n))
    return sum(own) / len(own), sum(naive) / len(naive)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_estimates_are_about_as_good_as_the_naive_guess_or_better(spark, tables, request):
    own, naive = errors(spark, spark.read.parquet(f"{request.getfixturevalue(tables)}/crime_records.parquet"))
    assert own <= 1.1 * naive + 0.5


def test_an_estimate_does_not_see_its_own_count(spark):
    schema = "Code_departement string, annee int, indicateur string, unite_de_compte string, nombre long, insee_pop int"
    rows = [(d, 2020, i, "u", 100 * k + j, 1000 * (j + 1)) for k, i in enumerate("xyz") for j, d in enumerate(("01", "02", "03"))]
    found = []
    for count in (7, 70_000):
        df = spark.createDataFrame([(*rows[4][:4], count, rows[4][5])] + rows[:4] + rows[5:], schema)
        found.append([r.estimate for r in crime.estimate_suppressed_counts(df).collect() if tuple(r)[:4] == rows[4][:4]])
    assert found[0] == pytest.approx(found[1]) and found[0][0] > 0
