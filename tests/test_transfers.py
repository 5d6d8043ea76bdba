"""Vote transfers between rounds: known transfers, odd rows, and a proof that no other shares fit better."""

import math
import os
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from areastats import jobs
from areastats.plans import transfers
from areastats.sources.tables import ELECTION_COLUMNS
from tests.test_functions import python_fold


def made_up_results(spark, rows):
    """Election results of (round, station, panel, last name, first name, percentage); invented for the test."""
    return spark.createDataFrame(
        [(f"2022_pres_{tour}", f"2022_pres_{tour}_{station}", "01001", station, panel, nom, prenom, ratio)
         for tour, station, panel, nom, prenom, ratio in rows],
        "id_election string, id_brut_miom string, code_commune string, code_bv string, no_panneau int, nom string, prenom string, "
        "ratio_voix_inscrits double")


def test_known_transfers_are_recovered(spark):
    rnd, rows = np.random.default_rng(1), []
    moves = np.array([[1.0, 0.0, 0.0], [0.25, 0.5, 0.25], [0.0, 0.1, 0.9]])
    for station in map(str, range(40)):
        a, b = rnd.uniform(5, 45, 2).tolist()
        one, two, _ = (np.array([a, b, 100 - a - b]) @ moves).tolist()
        rows += [("t1", station, 1, "ÉLAN", "Zoé ", a), ("t1", station, 2, "Bois", "Al", b),
                 ("t2", station, 1, "Elan", " Zoe", one), ("t2", station, 2, "BOIS", "AL", two)]
    rows += rows[:3]
    rows += [("t1", "one round", 1, "Only", "Here", 50.0)]
    for station, nom, ratio in (("no name", None, 5.0), ("no share", "Bois", None), ("nan", "Bois", math.nan)):
        rows += [("t1", station, 1, "Elan", "Zoe", 90.0), ("t2", station, 1, nom, "Al", ratio)]
    found = transfers.vote_transfer_between_rounds(made_up_results(spark, rows)).collect()
    shares = {(r.candidat_t1, r.candidat_t2): r.share for r in found}
    names = ["elan zoe", "bois al", "aucun"]
    assert {(r.annee, r.n_stations) for r in found} == {(2021, 40)} and len(found) == 9
    assert [[shares[a, b] for b in names] for a in names] == [pytest.approx(list(row), abs=1e-5) for row in moves]


def test_no_stations_give_no_rows(spark):
    assert transfers.vote_transfer_between_rounds(made_up_results(spark, [("t1", "1", 1, "A", "B", 9.0)])).count() == 0


def test_no_other_shares_fit_the_stations_better(spark, sf001):
    stations = defaultdict(set)
    for r in pq.read_table(os.path.join(sf001, "election_results.parquet"), columns=ELECTION_COLUMNS).to_pylist():
        if match := re.search(r"([0-9]{4})_pres_t([12])", r["id_election"] or ""):
            stations[int(match[1]) - 1, r["code_commune"], r["code_bv"]].add((match[2], *r.values()))
    at = {c: i + 1 for i, c in enumerate(ELECTION_COLUMNS)}
    by_year = defaultdict(list)
    for (year, *_), rows in stations.items():
        values = [(r[0], r[at["nom"]], r[at["prenom"]], r[at["ratio_voix_inscrits"]]) for r in rows]
        if {v[0] for v in values} == {"1", "2"} and not any(None in v or math.isnan(v[3]) for v in values):
            shares = {("1", "aucun"): 100.0, ("2", "aucun"): 100.0}
            for tour, nom, prenom, ratio in values:
                name = " ".join(python_fold(f"{nom} {prenom}").split())
                shares[tour, name] = shares.get((tour, name), 0.0) + ratio
                shares[tour, "aucun"] -= ratio
            by_year[year].append(shares)
    found = defaultdict(dict)
    for r in jobs.vote_transfer_between_rounds(spark, sf001).collect():
        assert r.n_stations == len(by_year[r.annee])
        found[r.annee][r.candidat_t1, r.candidat_t2] = r.share
    assert set(found) == set(by_year)
    for year, rows in by_year.items():
        first, second = (sorted({name for s in rows for t, name in s if t == tour}) for tour in "12")
        assert set(found[year]) == {(a, b) for a in first for b in second}
        x, y = (np.array([[s.get((tour, n), 0.0) for n in names] for s in rows]) for tour, names in (("1", first), ("2", second)))
        shares = np.array([[found[year][a, b] for b in second] for a in first])
        assert shares.min() >= 0 and np.allclose(shares.sum(axis=1), 1, atol=1e-9)
        left = y - x @ shares
        slope = -2 * x.T @ left
        # The error is convex, so moving to any other shares gains at most this much.
        assert (slope * shares).sum() - slope.min(axis=1).sum() <= 1e-6 * max((left**2).sum(), 1)
