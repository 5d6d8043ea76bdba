"""Builders for small API page logs used by the tests (all content made up)."""

import datetime as dt
import json

PAGE_SCHEMA = "url string, dataset string, page bigint, fetched_at timestamp, http_status int, body string"


def body(observations, identifier="DEMO", title="Exemple"):
    return json.dumps({"identifier": identifier, "title": {"fr": title}, "paging": {"page": 1},
                       "observations": observations})


def obs(dims, value=None, attributes=None, has_value=True):
    o = {"dimensions": dims}
    if attributes is not None:
        o["attributes"] = attributes
    o["measures"] = {"OBS_VALUE_NIVEAU": ({"value": value} if has_value else {})}
    return o


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 2, day, hour, minute)


def page_log(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)
