import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastats.operators.graph import connected_components
from areastats.operators.ordering import sort_by_keys
from areastats.operators.reshape import pivot_unique, unpivot


def test_positions_match_a_local_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["b", "a", None, "c"]), rnd.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(7)
    got = [(r.position, r.k, r.v) for r in sort_by_keys(df, ["k", "v"]).collect()]
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    assert sorted(got) == [(i + 1, k, v) for i, (k, v) in enumerate(expected)]


def test_pivot_and_unpivot_round_trip(spark):
    long = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 3.0), ("c", "z", 9.0)],
                                 "id string, cat string, v double")
    wide = pivot_unique(long, ["id"], "cat", "v", {"x": "cx", "y": "cy"})
    assert sorted(tuple(r) for r in wide.collect()) == [("a", 1.0, 2.0), ("b", 3.0, None), ("c", None, None)]
    back = unpivot(wide, ["id"], {"cx": "x", "cy": "y"}, "cat", "v").where(F.col("v").isNotNull())
    assert sorted(tuple(r) for r in back.collect()) == [("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 3.0)]


def test_components_match_brute_force(spark):
    rnd = random.Random(3)
    ids = [f"n{i:03d}" for i in range(60)]
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(40)]
    got = {r.id: r.component for r in connected_components(
        spark.createDataFrame([(i,) for i in ids], "id string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {i: i for i in ids}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {i: min(j for j in ids if find(j) == find(i)) for i in ids}
