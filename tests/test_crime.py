import math

from areastats.plans.crime import (crime_by_area_year, crime_rollup_by_region, validate_crime_records)
from areastats.sources.tables import CRIME_COLUMNS

SCHEMA = ", ".join(f"{c} {t}" for c, t in zip(CRIME_COLUMNS, [
    "string", "string", "int", "string", "string", "bigint", "double", "bigint", "int", "bigint", "int"]))


def crime_rows(spark, rows):
    full = [(d, "84", y, "Vols", "Faits", n, t, 1000, 2020, 500, 2020) for d, y, n, t in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_worked_example(spark):
    df = crime_rows(spark, [("01", 2020, 10, 1.0), ("01", 2020, 30, 4.0), ("01", 2021, None, None),
                            ("2A", 2020, 5, 0.5), ("2A", 2020, None, math.nan), (None, 2020, 7, 9.0)])
    got = sorted(tuple(r) for r in crime_by_area_year(df).collect())
    assert got == [("01", 2020, 40, 2.5), ("01", 2021, 0, None), ("2A", 2020, 5, 0.5)]


def test_codes_are_not_padded_and_repeats_count(spark):
    df = crime_rows(spark, [("1", 2020, 3, 1.0), ("01", 2020, 4, 2.0), ("01", 2020, 4, 2.0)])
    got = sorted(tuple(r) for r in crime_by_area_year(df).collect())
    assert got == [("01", 2020, 8, 2.0), ("1", 2020, 3, 1.0)]


def test_rollup_levels_add_up(spark):
    df = crime_rows(spark, [("01", 2020, 10, 1.0), ("02", 2020, 5, 2.0), (None, 2020, 1, None)])
    rows = {(r.level, r.Code_region, r.Code_departement): r.nombre for r in crime_rollup_by_region(df).collect()}
    assert rows[("national", None, None)] == 16
    assert rows[("region", "84", None)] == 16
    assert rows[("departement", "84", None)] == 1
    assert sum(v for k, v in rows.items() if k[0] == "departement") == 16


def test_validation_first_rule(spark):
    df = crime_rows(spark, [(None, None, -1, math.nan), ("01", None, 1, 1.0), ("01", 2020, -1, 1.0),
                            ("01", 2020, 1, math.nan), ("01", 2020, None, 2.0), ("01", 2020, None, None)])
    reasons = [r.reason for r in validate_crime_records(df).collect()]
    assert reasons == ["null_code", "null_annee", "negative_nombre", "nan_rate", "rate_without_count", None]
