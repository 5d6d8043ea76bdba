"""Physical-plan properties the jobs rely on to scale."""

import pytest

from areastats import jobs
from areastats.plans import elections
from areastats.sources.pages import current_pages, valid_fetches
from areastats.sources.revisions import page_revision_changes
from areastats.sources.tables import ELECTION_RESULTS, read_table
from tests.pagebuild import at, body, obs, page_log

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["crime_by_area_year", "unemployment_by_area_year", "population_by_age_band",
                                  "income_by_area_year", "candidates_by_area_round", "activity_by_status_age",
                                  "winner_by_area_round", "vote_share_by_family", "flatten_observations"])
def test_core_jobs_stay_in_the_jvm(spark, sf001, name):
    plan = executed(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_candidates_read_four_columns_and_push_the_filter(spark, sf001):
    plan = executed(jobs.candidates_by_area_round(spark, sf001))
    scan = next(line for line in plan.split("\n") if "election_results" in line and "FileScan" in line)
    assert "ReadSchema: struct<id_election:string,code_departement:string,nom:string,prenom:string>" in scan
    assert "StringContains(id_election,pres_t1)" in scan
    assert "BroadcastHashJoin" in plan


def test_polling_check_shuffles_once(spark, sf001):
    plan = executed(elections.polling_station_share_check(read_table(spark, sf001, ELECTION_RESULTS)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_winner_limits_before_the_shuffle(spark, sf001):
    plan = executed(jobs.winner_by_area_round(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_duplicate_search_shuffles_few_whole_rows(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # As for a table too large to be broadcast.
    try:
        rows = spark.range(20_000).selectExpr("if(id < 10, 0, id) as id", "nullif(id % 2, 1) as other")
        found = elections.election_duplicate_rows(rows)
        assert "SortMergeJoin" not in executed(found)
        assert sorted(map(tuple, found.collect()), key=str) == [(0, 0, 5), (0, None, 5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _made_up_log(spark):
    """Invented pages: fetched once, at two times, and several times at once with valid and broken bodies."""
    def page(*values):
        return body([obs({"GEO": "x"}, v) for v in values])

    return page_log(spark, [
        ("once", "demo", 1, at(1), 200, page(1)), ("twice", "demo", 1, at(1), 200, page(1, 2)), ("twice", "demo", 1, at(2), 200, page(1, 3)),
        ("tied", "demo", 1, at(1), 200, page(5)), ("tied", "demo", 1, at(1), 200, page(4)), ("tied", "demo", 1, at(1), 200, page(4)),
        ("tied", "demo", 1, at(2), 200, page(7)), ("tied", "demo", 1, at(2), 200, page(8)), ("tied", "demo", 1, at(2), 200, "{z"),
        ("timeless", "demo", 1, None, 200, page(1)), ("broken", "demo", 1, at(1), 500, page(1)), (None, "demo", 1, at(1), 200, page(6, 6))])


def test_current_pages_are_not_sorted_with_their_bodies(spark):
    found = current_pages(_made_up_log(spark))
    assert "ShuffledHashJoin" in executed(found)
    got = {r.url: (r.fetched_at and r.fetched_at.day, r.n_observations, '"value": 8' in r.body) for r in found.collect()}
    assert got == {"once": (1, 1, False), "twice": (2, 2, False), "tied": (2, 1, True), "timeless": (None, 1, False), None: (1, 2, False)}


def test_revisions_are_not_sorted_with_their_bodies(spark):
    found = page_revision_changes(_made_up_log(spark))
    assert "ShuffledHashJoin" in executed(found)
    assert sorted((r.url, r.obs_index, r.old_value, r.new_value) for r in found.collect()) == [("tied", 0, 4.0, 8.0), ("twice", 1, 2.0, 3.0)]


def test_checking_a_fetch_lists_its_observations_once(spark):
    plan = executed(valid_fetches(_made_up_log(spark)))
    assert plan.count("[0].observations") == 1
