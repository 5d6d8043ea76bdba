from pyspark.sql import functions as F

from areastats.sources.pages import (latest_api_pages, observation_columns, observation_quality_report,
                                     observations, quarantine_api_pages, current_pages, slice_observations)
from areastats.sources.revisions import page_revision_changes
from tests.pagebuild import at, body, obs, page_log


def example_body():
    return body([
        obs({"GEO": "2025-DEP-01", "TIME_PERIOD": "2021"}, 100.5, {"STATUS": "A"}),
        obs({"GEO": "2025-DEP-2A", "TIME_PERIOD": "2021"}, has_value=False),
        obs({"GEO": "2025-DEP-971", "TIME_PERIOD": "2020"}, 7, {"TIME_PERIOD": "2021"}),
    ])


def test_flatten_worked_example(spark):
    log = page_log(spark, [("u1", "demo", 1, at(1), 200, example_body())])
    got = sorted((r.obs_index, r.fields, r.value) for r in observations(log).collect())
    assert got == [
        (0, {"GEO": "2025-DEP-01", "TIME_PERIOD": "2021", "STATUS": "A"}, 100.5),
        (1, {"GEO": "2025-DEP-2A", "TIME_PERIOD": "2021"}, None),
        (2, {"GEO": "2025-DEP-971", "TIME_PERIOD": "2021"}, 7.0),
    ]


def test_values_text_null_and_odd_shapes(spark):
    # Made-up observations with textual, null and misplaced values.
    b = body([obs({"G": "a"}, "12 340"), obs({"G": "b"}, "1.5e3"), obs({"G": "c"}, None), 5,
              {"dimensions": ["x"], "measures": {"OBS_VALUE_NIVEAU": {"value": "-2"}}},
              obs({"G": "d", "N": 3, "Z": None}, "1,5e3")])
    log = page_log(spark, [("u", "d", 1, at(1), 200, b)])
    got = sorted((r.obs_index, r.fields, r.value) for r in observations(log).collect())
    assert got == [(0, {"G": "a"}, None), (1, {"G": "b"}, 1500.0), (2, {"G": "c"}, None), (3, {}, None),
                   (4, {}, -2.0), (5, {"G": "d", "N": "3", "Z": None}, None)]
    report = observation_quality_report(current_pages(log)).collect()[0]
    assert (report.n_observations, report.n_value_absent, report.n_value_null, report.n_value_text,
            report.n_value_unparsed, report.n_no_attributes) == (6, 1, 1, 4, 2, 6)


def test_current_page_rules(spark):
    good_old = body([obs({"GEO": "x"}, 1)])
    good_new = body([obs({"GEO": "x"}, 2), obs({"GEO": "y"}, 3)])
    log = page_log(spark, [
        ("u", "d", 1, at(1), 200, good_old),
        ("u", "d", 1, at(3), 503, "<html>busy</html>"),
        ("u", "d", 1, at(4), 200, good_new[:30]),
        ("u", "d", 1, at(2), 200, good_new),
        ("u", "d", 1, at(2), 200, good_new),
        ("v", "d", 2, at(1), 503, "<html>busy</html>"),
        ("w", "d", 3, at(1), 200, '{"identifier": 5, "title": {"fr": "t"}, "observations": []}'),
        ("w", "d", 3, at(1, 1), 200, '{"identifier": "W", "title": {"fr": "t"}, "observations": {}}'),
        ("w", "d", 3, at(1, 2), 200, '[1, 2]'),
    ])
    latest = {r.url: (r.fetched_at, r.n_observations) for r in latest_api_pages(log).collect()}
    assert latest == {"u": (at(2), 2)}
    reasons = sorted((r.url, r.reason) for r in quarantine_api_pages(log).collect())
    assert reasons == [("u", "http_status"), ("u", "unparsable"), ("v", "http_status"), ("w", "missing_field"),
                       ("w", "missing_field"), ("w", "unparsable")]
    changes = page_revision_changes(log).collect()
    assert [(r.obs_index, r.old_value, r.new_value) for r in changes] == [(0, 1.0, 2.0)]


def test_observation_columns_and_slice(spark):
    log = page_log(spark, [("u1", "demo", 1, at(1), 200, example_body())])
    flat = observations(log)
    cols = sorted((r.field, r.n_observations) for r in observation_columns(flat).collect())
    assert cols == [("GEO", 3), ("STATUS", 1), ("TIME_PERIOD", 3)]
    sliced = slice_observations(flat, "demo", "DEP", {"TIME_PERIOD": ["2021"], "STATUS": ["A", "B"]})
    assert [r.obs_index for r in sliced.collect()] == [0]
    assert slice_observations(flat, "demo", "REG", {}).count() == 0


def test_observations_as_columns(spark):
    from areastats.sources.pages import observations_as_columns

    log = page_log(spark, [("u1", "demo", 1, at(1), 200, body([
        obs({"GEO": "a", "value": "x"}, 1), obs({"AGE": "Y15T24"}, 2, {"GEO": "b"})]))])
    wide = observations_as_columns(observations(log))
    assert wide.columns == ["url", "obs_index", "dataset", "AGE", "GEO", "field_value", "value"]
    rows = sorted((r.obs_index, r.AGE, r.GEO, r.field_value, r.value) for r in wide.collect())
    assert rows == [(0, None, "a", "x", 1.0), (1, "Y15T24", "b", None, 2.0)]
