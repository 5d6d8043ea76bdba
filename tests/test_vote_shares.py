"""Vote shares predicted from area profiles: accuracy, areas kept out of their own model, and odd rows."""

import numpy as np
import pandas as pd
import pytest

from areastats import jobs
from areastats.plans import vote_shares


def made_up_round(n=60, noise=0.01):
    """Shares of two families that follow an area's income, and figures that say nothing; invented for the test."""
    rnd = np.random.default_rng(2)
    income, other = rnd.uniform(15_000, 30_000, n), rnd.uniform(0, 100, n)
    right = 0.2 + 0.5 * np.log(income / 15_000) + rnd.normal(0, noise, n)
    area = [f"{i:02}" for i in range(n)]
    both = [pd.DataFrame({"code_departement": area, "annee": 2021, "tour": "t1", "famille_politique": family, "share": share,
                          "income_mean": income, "other": other}) for family, share in (("droite", right), ("gauche", 1 - right))]
    return pd.concat(both, ignore_index=True)


def naive_errors(rows):
    """Error of the mean share over the other areas, an absent family counting as 0."""
    table = rows.pivot(index="code_departement", columns="famille_politique", values="share").fillna(0.0)
    guess = (table.sum() - table) / (len(table) - 1)
    return [abs(r.share - guess.loc[r.code_departement, r.famille_politique]) for r in rows.itertuples()]


def test_a_profile_that_matters_is_learned():
    rows = made_up_round()
    found = vote_shares.predict_round(rows)
    assert len(found) == len(rows)
    assert (found["share"] - found["predicted"]).abs().mean() < 0.2 * np.mean(naive_errors(rows))


def test_votes_of_an_area_do_not_change_its_predictions():
    rows = made_up_round()
    changed = rows.copy()
    mine = changed["code_departement"] == "07"
    changed.loc[mine, "share"] = [0.99, 0.01]
    before, after = (vote_shares.predict_round(r).set_index(["code_departement", "famille_politique"])["predicted"] for r in (rows, changed))
    assert before["07"].tolist() == after["07"].tolist() and before["08"].tolist() != after["08"].tolist()


def test_missing_profiles_and_shares(spark):
    shares = spark.createDataFrame(
        [("01", 2021, "t1", "droite", 0.4), ("01", 2021, "t1", "gauche", 0.6), ("02", 2021, "t1", "gauche", 1.0),
         ("03", 2021, "t1", "droite", None), ("01", 2016, "t2", "droite", 1.0)],
        "code_departement string, annee int, tour string, famille_politique string, share double")
    profiles = spark.createDataFrame([("01", 2021, "t1", "x", "droite", 5.0, None)], "code_departement string, annee int, tour string, "
                                     "candidat_folded string, famille_politique string, income_mean double, other double")
    found = vote_shares.predict_family_vote_share(shares, profiles)
    assert {(r.code_departement, r.annee, r.famille_politique): r.predicted for r in found.collect()} == {
        ("01", 2021, "droite"): 0.0, ("01", 2021, "gauche"): pytest.approx(0.5), ("02", 2021, "gauche"): pytest.approx(0.3),
        ("01", 2016, "droite"): None}
    assert vote_shares.predict_family_vote_share(shares.limit(0), profiles).count() == 0


def test_real_tables_are_predicted_about_as_well_as_by_the_mean(spark, sf001):
    found = jobs.predict_family_vote_share(spark, sf001).toPandas()
    known = jobs.vote_share_by_family(spark, sf001).where("share is not null").count()
    assert len(found) == known and found["predicted"].between(0, 1).all()
    naive = [e for _, rows in found.groupby(["annee", "tour"]) for e in naive_errors(rows)]
    assert (found["share"] - found["predicted"]).abs().mean() <= 1.2 * np.mean(naive) + 0.001
