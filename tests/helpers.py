import math

import duckdb

RAW_TABLES = ["election_results", "crime_records", "api_pages", "sheet_rows", "party_lookup", "status_lookup",
              "crime_dictionary", "source_manifest"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def _raw(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_raw(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def assert_rows_close(got, expected, rel=1e-9):
    """Same multiset of rows, doubles equal within ``rel`` (sums may be added in any order)."""
    a = sorted((tuple(_raw(x) for x in r) for r in got), key=lambda r: repr(_coarse(r)))
    b = sorted((tuple(_raw(x) for x in r) for r in expected), key=lambda r: repr(_coarse(r)))
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, bad[:3]


def assert_same(df, con, sql):
    d = con.sql(sql)
    assert [c.lower() for c in d.columns] == [c.lower() for c in df.columns]
    assert_rows_close(df.collect(), d.fetchall())
