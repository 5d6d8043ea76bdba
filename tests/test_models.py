"""Model jobs on made-up, well-separated inputs: held-out accuracy and recovered groups."""

import random

from pyspark.sql import functions as F

from areastats.plans.models import area_profile_clusters, predict_candidate_family
from areastats.sources.tables import ELECTION_COLUMNS

SCHEMA = ", ".join(f"{c} {t}" for c, t in zip(ELECTION_COLUMNS, ["string"] * 9 + ["int", "bigint", "double", "double"]
                                                + ["string"] * 5))


def test_family_prediction_held_out(spark):
    rnd = random.Random(1)
    families = {"gauche": ("SOC", ["01", "02"]), "centre": ("REM", ["03", "04"]), "droite": ("LR", ["05", "06"])}
    people = [(f"NOM{i:02d}", f"Prenom{i:02d}", fam) for i, fam in enumerate(list(families) * 10)]
    rows = []
    for nom, prenom, fam in people:
        nuance, deps = families[fam]
        for _ in range(12):
            dep = rnd.choice(deps)
            rows.append(("2022_pres_t1", dep, nom, prenom, "x", dep + "001", "0001", nuance, "M", 1,
                         rnd.randint(10, 90), 10.0, 20.0, None, None, None, None, None))
    results = spark.createDataFrame(rows, SCHEMA)
    known, held_out = people[:20], people[20:]
    lookup = spark.createDataFrame([(i, f"{n} {p}", fam) for i, (n, p, fam) in enumerate(known)],
                                   "pos bigint, nom string, famille_politique string")
    predicted = {r.candidat_folded: r.famille_politique_predite
                 for r in predict_candidate_family(results, lookup).collect()}
    truth = {f"{n} {p}".lower(): fam for n, p, fam in held_out}
    assert set(predicted) == set(truth)
    accuracy = sum(predicted[k] == v for k, v in truth.items()) / len(truth)
    assert accuracy >= 0.9


def test_area_clusters_recover_groups(spark):
    rows = []
    for g, base in enumerate([(10, 40, 30, 20000, 5, 2), (30, 40, 10, 30000, 12, 8)]):
        for i in range(8):
            a, b, c, inc, u, cr = base
            for year in (2020, 2021):
                rows.append((f"{g}{i}", year, 100, cr + 0.01 * i, u + 0.01 * i, a + i * 0.1, float(b), float(c),
                             float(inc + i)))
    panel = spark.createDataFrame(rows, "Code_departement string, annee int, delinquance_nombre bigint, "
                                        "delinquance_taux_pour_mille double, taux_chomage_taux_moyen double, "
                                        "age_moyen_entre15et24 double, age_moyen_entre25et54 double, "
                                        "age_moyen_plus55 double, income_mean double")
    got = area_profile_clusters(panel, k=2).select("Code_departement", "cluster").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.Code_departement[0], set()).add(r.cluster)
    assert all(len(v) == 1 for v in by_group.values()) and by_group["0"] != by_group["1"]
