"""Jobs with bounded-error or graph answers, checked against exact brute-force versions."""

import math
import os

import pyarrow.parquet as pq

from areastats import jobs
from areastats.functions.text import concat_strict, fold_text


def _rank_ok(value, values, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_crime_rate_percentiles(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "crime_records.parquet"), columns=["annee", "taux_pour_mille"]).to_pylist()
    by_year = {}
    for r in rows:
        t = r["taux_pour_mille"]
        if r["annee"] is not None and t is not None and not math.isnan(t):
            by_year.setdefault(r["annee"], []).append(t)
    got = jobs.crime_rate_percentiles(spark, sf001).collect()
    assert {r.annee for r in got} == set(by_year)
    for r in got:
        vals = by_year[r.annee]
        assert r.n_rows == len(vals)
        assert _rank_ok(r.p50, vals, 0.5) and _rank_ok(r.p90, vals, 0.9) and _rank_ok(r.p99, vals, 0.99)


def test_approx_distinct_counts_within_five_percent(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "election_results.parquet"),
                         columns=["id_election", "code_departement", "code_commune", "code_bv"]).to_pylist()
    exact = {}
    for r in rows:
        if r["id_election"] and r["code_departement"] and r["code_bv"] is not None:
            exact.setdefault((r["id_election"], r["code_departement"]), set()).add((r["code_commune"], r["code_bv"]))
    got = {(r.id_election, r.code_departement): r.n_bureaux_approx
           for r in jobs.approx_bureaux_per_area(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_top_communes_bounds(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "election_results.parquet"),
                         columns=["id_election", "code_commune", "voix"]).to_pylist()
    per, total = {}, {}
    for r in rows:
        if r["id_election"] and r["code_commune"] and r["voix"] is not None:
            per[(r["id_election"], r["code_commune"])] = per.get((r["id_election"], r["code_commune"]), 0) + r["voix"]
            total[r["id_election"]] = total.get(r["id_election"], 0) + r["voix"]
    got = {(r.id_election, r.code_commune): r.voix_approx for r in jobs.approx_top_communes_by_votes(spark, sf001).collect()}
    for (e, c), v in per.items():
        if v >= 0.01 * total[e]:
            assert (e, c) in got
        if v < 0.009 * total[e]:
            assert (e, c) not in got
    assert all(abs(v - per[k]) <= 0.001 * total[k[0]] for k, v in got.items())


def _within_one_edit(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_name_clusters_match_brute_force(spark, sf0001):
    results = spark.read.parquet(os.path.join(sf0001, "election_results.parquet"))
    folded = results.select(fold_text(concat_strict("nom", "prenom"))).distinct().collect()
    names = sorted({r[0] for r in folded if r[0] is not None})
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_len = {}
    for n in names:
        by_len.setdefault(len(n), []).append(n)
    for n in names:
        for m in by_len.get(len(n), []) + by_len.get(len(n) + 1, []):
            if m != n and _within_one_edit(n, m):
                a, b = find(n), find(m)
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.folded: (r.cluster, r.cluster_size) for r in jobs.candidate_name_clusters(spark, sf0001).collect()}
    assert got == expected
