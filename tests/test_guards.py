"""Checks that must stop or mark bad input whichever columns a job reads."""

import datetime

import pytest

from areastats.functions.numbers import to_number
from areastats.operators.graph import connected_components
from areastats.operators.reshape import pivot_unique
from areastats.plans.elections import presidential_rows
from areastats.sources.pages import check_fetches


def test_a_duplicate_cell_stops_counts_and_key_reads(spark):
    rows = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 2.0)], "id string, cat string, v double")
    wide = pivot_unique(rows, ["id"], "cat", "v", {"x": "cx"})
    for read in (wide.count, wide.select("id").collect, wide.collect):
        with pytest.raises(Exception, match="duplicate cell x"):
            read()


def test_an_election_without_a_year_stops_counts(spark):
    rows = spark.createDataFrame([("pres_t1", "01")], "id_election string, code_departement string")
    with pytest.raises(Exception, match="without a year"):
        presidential_rows(rows).count()


def test_numbers_end_where_the_text_does(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("1e3",), (" 1",)], "t string")
    assert [r[0] for r in rows.select(to_number("t")).collect()] == [12.0, None, 1000.0, None]


def test_a_body_is_one_json_object_and_nothing_else(spark):
    good = '{"identifier": "i", "title": {"fr": "t"}, "observations": []}'
    bodies = [good, good + " xyz", good + "}", good + " " + good, "[]", good + ", 1", f" {good}\n"]
    at = datetime.datetime(2026, 2, 1)
    rows = spark.createDataFrame([(str(i), at, 200, b) for i, b in enumerate(bodies)],
                                 "url string, fetched_at timestamp, http_status int, body string")
    found = {int(r.url): r.reason for r in check_fetches(rows).collect()}
    assert [found[i] for i in range(7)] == [None, *["unparsable"] * 5, None]


def test_a_chain_of_300_links_is_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(300)], "src long, dst long")
    found = connected_components(spark.range(302), edges).collect()
    assert {(r.id, r.component) for r in found} == {(i, 0) for i in range(301)} | {(301, 301)}
