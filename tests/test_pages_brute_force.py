"""Flat observations and page revisions against a plain-Python reading of the page log."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from areastats.sources.pages import observations
from areastats.sources.revisions import page_revision_changes

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _valid(row):
    if row["http_status"] != 200 or row["body"] is None:
        return None
    try:
        doc = json.loads(row["body"], parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("identifier"), str):
        return None
    if not isinstance(doc.get("title"), dict) or not isinstance(doc["title"].get("fr"), str):
        return None
    return doc if isinstance(doc.get("observations"), list) else None


def _text(v):
    return None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _flat(o):
    fields = {}
    if isinstance(o, dict):
        for part in ("dimensions", "attributes"):
            if isinstance(o.get(part), dict):
                fields.update({k: _text(v) for k, v in o[part].items()})
    value = None
    m = o.get("measures") if isinstance(o, dict) else None
    v = m.get("OBS_VALUE_NIVEAU") if isinstance(m, dict) else None
    v = v.get("value") if isinstance(v, dict) else None
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        value = float(v)
    elif isinstance(v, str) and DECIMAL.fullmatch(v):
        value = float(v)
    return fields, value


def _current(rows):
    best = {}
    for r in rows:
        doc = _valid(r)
        if doc is None:
            continue
        key = (r["fetched_at"], r["body"])
        if r["url"] not in best or key > best[r["url"]][0]:
            best[r["url"]] = (key, r, doc)
    return best


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_flatten_matches_plain_python(spark, which):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = pq.read_table(os.path.join(sf001, "api_pages.parquet")).to_pylist()
    expected = set()
    for url, (_, r, doc) in _current(rows).items():
        for i, o in enumerate(doc["observations"]):
            fields, value = _flat(o)
            expected.add((url, i, r["dataset"], tuple(sorted(fields.items())), value))
    log = spark.read.parquet(os.path.join(sf001, "api_pages.parquet"))
    got = {(r.url, r.obs_index, r.dataset, tuple(sorted(r.fields.items())), r.value)
           for r in observations(log).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_page_revisions_match_plain_python(spark, which):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = pq.read_table(os.path.join(sf001, "api_pages.parquet")).to_pylist()
    by_url = {}
    for r in rows:
        doc = _valid(r)
        if doc is not None:
            by_url.setdefault(r["url"], []).append(((r["fetched_at"], r["body"]), doc))
    expected = set()
    for url, fetches in by_url.items():
        if len({k[0] for k, _ in fetches}) < 2:
            continue
        first, latest = min(fetches, key=lambda f: f[0]), max(fetches, key=lambda f: f[0])
        old, new = first[1]["observations"], latest[1]["observations"]
        for i in range(min(len(old), len(new))):
            a, b = _flat(old[i])[1], _flat(new[i])[1]
            if a != b:
                expected.add((url, i, a, b))
    log = spark.read.parquet(os.path.join(sf001, "api_pages.parquet"))
    got = {(r.url, r.obs_index, r.old_value, r.new_value) for r in page_revision_changes(log).collect()}
    assert got == expected


def test_slice_matches_plain_python(spark, sf001):
    from areastats import jobs

    rows = pq.read_table(os.path.join(sf001, "api_pages.parquet")).to_pylist()
    wanted = {"SEX": {"_T"}, "EDUC": {"_T"}, "EMPSTA_ENQ": {"1", "31", "33", "35", "36"}}
    expected = set()
    for url, (_, r, doc) in _current(rows).items():
        if r["dataset"] != "activity_status":
            continue
        for i, o in enumerate(doc["observations"]):
            fields, value = _flat(o)
            geo = (fields.get("GEO") or "").split("-") if fields.get("GEO") is not None else []
            if len(geo) > 1 and geo[1] == "DEP" and all(fields.get(k) in v for k, v in wanted.items()):
                expected.add((url, i, value))
    got = {(r.url, r.obs_index, r.value) for r in jobs.slice_observations(spark, sf001).collect()}
    assert got == expected
