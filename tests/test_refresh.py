"""Silver tables day by day, against tables built anew from the fetches up to each day."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from areastats import jobs
from areastats.plans import refresh, silver
from areastats.sources.pages import observations
from areastats.sources.tables import STATUS_LOOKUP, read_page_log, read_table
from tests.pagebuild import at, body, obs, page_log


def income(area, value, year="2020"):
    return obs({"GEO": f"2025-DEP-{area}", "TIME_PERIOD": year, "FILOSOFI_MEASURE": "MED_SL", "TPH_FISCAL": "_T",
                "UNIT_MEASURE": "EUR_YR"}, value)


def changes(spark, fetches):
    # Made-up fetches of income pages: url, time, status, observations.
    log = page_log(spark, [(url, "living_standard", 1, time, status, body(found)) for url, time, status, found in fetches])
    statuses = spark.createDataFrame([], "EMPSTA_ENQ string, Statut_emploi string, pos int")
    rows = refresh.daily_changes(refresh.dated_observations(log), statuses).collect()
    return sorted((r.day.day, r.Code_departement or "", r.annee, r.rows_before, r.rows_after, r.change) for r in rows)


def test_worked_example(spark):
    assert changes(spark, [
        ("a", at(1, 8), 200, [income("01", 5), income("02", 6)]),
        ("a", at(1, 23, 59), 200, [income("01", 7), income("02", 6)]),
        ("a", at(2), 200, [income("01", 7), income("02", 9)]),
        ("a", at(3), 500, []),
        ("b", at(4), 200, [income("01", 7)]),
        ("b", at(4), 200, [income("01", 7)]),
        ("a", at(5), 200, [income("01", 7)]),
        ("b", at(6), 200, [income("01", None)]),
    ]) == [(1, "01", 2020, 0, 1, "added"), (1, "02", 2020, 0, 1, "added"), (2, "02", 2020, 1, 1, "changed"),
           (4, "01", 2020, 1, 2, "changed"), (5, "02", 2020, 1, 0, "removed"), (6, "01", 2020, 2, 2, "changed")]


def test_no_fetches_and_areas_without_a_code(spark):
    nameless = obs({**income("x", 1)["dimensions"], "GEO": "DEP"}, 3)
    assert changes(spark, [("a", at(1), 404, [])]) == []
    assert changes(spark, [("a", at(1), 200, [nameless]), ("a", at(2), 200, [])]) == [
        (1, "", 2020, 0, 1, "added"), (2, "", 2020, 1, 0, "removed")]


def test_a_bad_year_fails_although_it_was_mended_later(spark):
    with pytest.raises(Exception, match="TIME_PERIOD"):
        changes(spark, [("a", at(1), 200, [income("01", 5, "soon")]), ("a", at(2), 200, [income("01", 5)])])


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_against_tables_built_anew_for_each_day(spark, folder, request):
    folder = request.getfixturevalue(folder)
    log, statuses = read_page_log(spark, folder).persist(), read_table(spark, folder, STATUS_LOOKUP)
    found = jobs.silver_daily_refresh(spark, folder)
    got = {(str(r.day), r.table, r.Code_departement, r.annee): (r.rows_before, r.rows_after) for r in found.collect()}
    assert len(got) == found.count() > 0

    def built(pages):
        rows = {}
        for name, table in refresh.silver_tables(observations(pages).persist(), statuses).items():
            for r in table.collect():
                rows.setdefault((name, r.Code_departement, r.annee), Counter())[str(r)] += 1
        return rows

    day = F.date_format("fetched_at", "yyyy-MM-dd")
    days = sorted(r[0] for r in log.select(day).distinct().collect())
    # Three days in a row, from the busiest one on, as each takes a whole build.
    first = max(range(len(days) - 2), key=lambda i: sum(k[0] == days[i] for k in got))
    before = built(log.where(day < days[first]))
    for today in days[first:first + 3]:
        after = built(log.where(day <= today))
        assert {k[1:]: v for k, v in got.items() if k[0] == today} == {
            k: (before.get(k, Counter()).total(), after.get(k, Counter()).total())
            for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
        before = after
    for name, table in refresh.silver_tables(observations(log), statuses).items():
        stored = silver.read_table(spark, jobs.silver_root(spark), name)
        assert Counter(map(str, stored.collect())) == Counter(map(str, table.collect()))
