"""Cross-dataset views: the area x year panel, coverage, code audit, models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.codes import KNOWN_AREA_CODES, is_known_area, zero_pad
from areastats.operators.stats import ols_two_regressors
from areastats.sources.pages import geo_token, has_geo_token

KEY = ["Code_departement", "annee"]


def area_year_panel(crime: DataFrame, unemployment: DataFrame, ages: DataFrame, income: DataFrame) -> DataFrame:
    """One row per departement-year present in any input, measures side by side.

    Inputs are aggregated silver tables (one row per key), so the outer joins
    are on small tables; income may repeat a key and is averaged first.
    """
    inc = (income.where(F.col("Code_departement").isNotNull()).groupBy(*KEY)
           .agg(F.avg("revenu_moyen").alias("income_mean")))
    parts = [
        crime.select(*KEY, "delinquance_nombre", "delinquance_taux_pour_mille"),
        unemployment.select(*KEY, "taux_chomage_taux_moyen"),
        ages.select(*KEY, "age_moyen_entre15et24", "age_moyen_entre25et54", "age_moyen_plus55"),
        inc,
    ]
    return reduce(lambda a, b: a.join(b, KEY, "full_outer"), parts)


def panel_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Per departement and dataset: number of years, first and last year covered."""
    parts = []
    for name, df in tables.items():
        code = "Code_departement" if "Code_departement" in df.columns else "code_departement"
        parts.append(df.select(F.col(code).alias("Code_departement"), "annee").where(
            F.col("Code_departement").isNotNull()).withColumn("dataset", F.lit(name)))
    union = reduce(lambda a, b: a.unionByName(b), parts)
    return union.groupBy("Code_departement", "dataset").agg(
        F.countDistinct("annee").cast("int").alias("n_years"), F.min("annee").alias("first_year"),
        F.max("annee").alias("last_year"))


def area_code_conformance(crime_records: DataFrame, results: DataFrame, unemployment_codes: DataFrame,
                          obs: DataFrame) -> DataFrame:
    """Every raw area code per source, its normalised form, frequency and validity.

    ``unemployment_codes`` holds the raw ``code`` of each departement data line.
    Each source is reduced by its own aggregation before the union.
    """
    def counted(df: DataFrame, source) -> DataFrame:
        return df.where(F.col("raw_code").isNotNull() & (F.col("raw_code") != "")).groupBy(
            source.alias("source"), "raw_code").agg(F.count(F.lit(1)).alias("n_rows"))

    parts = [
        counted(crime_records.select(F.col("Code_departement").alias("raw_code")), F.lit("crime")),
        counted(results.select(F.col("code_departement").alias("raw_code")), F.lit("elections")),
        counted(unemployment_codes.select(F.col("code").alias("raw_code")), F.lit("unemployment")),
        counted(obs.where(has_geo_token("DEP")).select("dataset", geo_token(2).alias("raw_code")), F.col("dataset")),
    ]
    union = reduce(lambda a, b: a.unionByName(b), parts)
    norm = zero_pad("raw_code")
    return union.select("source", "raw_code", norm.alias("normalised"), "n_rows", is_known_area(norm).alias("known"))


def crime_vs_unemployment_correlation(crime: DataFrame, unemployment: DataFrame, min_areas: int = 3) -> DataFrame:
    """Per year, Pearson correlation and slope of crime rate on unemployment rate."""
    pairs = crime.join(unemployment, KEY).where(
        F.col("delinquance_taux_pour_mille").isNotNull() & F.col("taux_chomage_taux_moyen").isNotNull())
    x, y = "taux_chomage_taux_moyen", "delinquance_taux_pour_mille"
    agg = pairs.groupBy("annee").agg(F.count(F.lit(1)).alias("n_areas"), F.covar_pop(x, y).alias("sxy"),
                                     F.var_pop(x).alias("sxx"), F.var_pop(y).alias("syy"))
    pearson = F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    return agg.where(F.col("n_areas") >= min_areas).select("annee", "n_areas", pearson.alias("pearson"),
                                                           slope.alias("slope"))


def unemployment_regression(panel: DataFrame) -> DataFrame:
    """One linear model of unemployment on crime rate and median income over all area-years."""
    rows = panel.where(F.col("taux_chomage_taux_moyen").isNotNull() & F.col("delinquance_taux_pour_mille").isNotNull()
                       & F.col("income_mean").isNotNull())
    return ols_two_regressors(rows, "taux_chomage_taux_moyen", "delinquance_taux_pour_mille", "income_mean",
                              terms=("intercept", "crime_rate", "income"))


# --- the same jobs in SQL (DuckDB), for checking them ------------------------------

def _sqls():
    from areastats.plans.crime import CRIME_BY_AREA_YEAR_SQL
    from areastats.plans.elections import CANDIDATES_BY_AREA_ROUND_SQL
    from areastats.plans.observations import (ACTIVITY_BY_STATUS_AGE_SQL, INCOME_BY_AREA_YEAR_SQL,
                                              POPULATION_BY_AGE_BAND_SQL)
    from areastats.plans.unemployment import UNEMPLOYMENT_BY_AREA_YEAR_SQL

    return {"crime_by_area_year": CRIME_BY_AREA_YEAR_SQL, "unemployment_by_area_year": UNEMPLOYMENT_BY_AREA_YEAR_SQL,
            "population_by_age_band": POPULATION_BY_AGE_BAND_SQL, "income_by_area_year": INCOME_BY_AREA_YEAR_SQL,
            "candidates_by_area_round": CANDIDATES_BY_AREA_ROUND_SQL,
            "activity_by_status_age": ACTIVITY_BY_STATUS_AGE_SQL}


_S = _sqls()

AREA_YEAR_PANEL_SQL = f"""
WITH c AS ({_S["crime_by_area_year"]}), u AS ({_S["unemployment_by_area_year"]}),
p AS ({_S["population_by_age_band"]}), i0 AS ({_S["income_by_area_year"]}),
i AS (SELECT Code_departement, annee, AVG(revenu_moyen) AS income_mean FROM i0
      WHERE Code_departement IS NOT NULL GROUP BY ALL),
k AS (SELECT Code_departement, annee FROM c UNION SELECT Code_departement, annee FROM u
      UNION SELECT Code_departement, annee FROM p UNION SELECT Code_departement, annee FROM i)
SELECT k.Code_departement, k.annee, c.delinquance_nombre, c.delinquance_taux_pour_mille, u.taux_chomage_taux_moyen,
       p.age_moyen_entre15et24, p.age_moyen_entre25et54, p.age_moyen_plus55, i.income_mean
FROM k LEFT JOIN c USING (Code_departement, annee) LEFT JOIN u USING (Code_departement, annee)
LEFT JOIN p USING (Code_departement, annee) LEFT JOIN i USING (Code_departement, annee)
"""

PANEL_COVERAGE_SQL = "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in _S.items()) + """,
u AS (""" + "\nUNION ALL ".join(
    f"SELECT {'code_departement' if name == 'candidates_by_area_round' else 'Code_departement'} AS Code_departement, "
    f"'{name}' AS dataset, annee FROM {name}" for name in _S) + """)
SELECT Code_departement, dataset, CAST(COUNT(DISTINCT annee) AS INTEGER) AS n_years, MIN(annee) AS first_year,
       MAX(annee) AS last_year
FROM u WHERE Code_departement IS NOT NULL GROUP BY ALL
"""

BUILD_SILVER_LAYER_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS \"table\", COUNT(*) AS row_count FROM ({sql})" for name, sql in _S.items())

CRIME_VS_UNEMPLOYMENT_CORRELATION_SQL = f"""
WITH c AS ({_S["crime_by_area_year"]}), u AS ({_S["unemployment_by_area_year"]}),
j AS (SELECT annee, taux_chomage_taux_moyen AS x, delinquance_taux_pour_mille AS y FROM c JOIN u
      USING (Code_departement, annee) WHERE x IS NOT NULL AND y IS NOT NULL),
a AS (SELECT annee, COUNT(*) AS n_areas, covar_pop(x, y) AS sxy, var_pop(x) AS sxx, var_pop(y) AS syy
      FROM j GROUP BY annee)
SELECT annee, n_areas, CASE WHEN sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS pearson,
       CASE WHEN sxx > 0 THEN sxy / sxx END AS slope
FROM a WHERE n_areas >= 3
"""

def _conformance_sql():
    from areastats.operators.grids import GRID_LINES_SQL
    from areastats.sources.pages import OBSERVATIONS_SQL, field_sql

    known = ", ".join(f"'{c}'" for c in KNOWN_AREA_CODES)
    return f"""
WITH {GRID_LINES_SQL}, {OBSERVATIONS_SQL},
raw AS (
  SELECT 'crime' AS source, Code_departement AS raw_code FROM crime_records
  UNION ALL SELECT 'elections', code_departement FROM election_results
  UNION ALL SELECT 'unemployment', cells[list_position(header, 'Code')] FROM lines
            WHERE sheet = 'Département' AND list_position(header, 'Code') IS NOT NULL
  UNION ALL SELECT dataset, string_split(g, '-')[3] FROM (SELECT dataset, {field_sql("GEO")} AS g FROM obs)
            WHERE list_contains(string_split(g, '-'), 'DEP')),
c AS (SELECT source, raw_code, COUNT(*) AS n_rows FROM raw WHERE raw_code IS NOT NULL AND raw_code <> '' GROUP BY ALL)
SELECT source, raw_code, lpad(raw_code, CAST(greatest(2, length(raw_code)) AS INTEGER), '0') AS normalised, n_rows,
       lpad(raw_code, CAST(greatest(2, length(raw_code)) AS INTEGER), '0') IN ({known}) AS known
FROM c
"""


AREA_CODE_CONFORMANCE_SQL = _conformance_sql()

UNEMPLOYMENT_REGRESSION_SQL = f"""
WITH p AS ({AREA_YEAR_PANEL_SQL}),
r AS (SELECT taux_chomage_taux_moyen AS y, delinquance_taux_pour_mille AS x1, income_mean AS x2 FROM p
      WHERE taux_chomage_taux_moyen IS NOT NULL AND delinquance_taux_pour_mille IS NOT NULL AND income_mean IS NOT NULL),
s AS (SELECT COUNT(*) AS n, AVG(y) AS my, AVG(x1) AS m1, AVG(x2) AS m2, var_pop(x1) AS s11, var_pop(x2) AS s22,
             covar_pop(x1, x2) AS s12, covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y, var_pop(y) AS syy FROM r),
b AS (SELECT *, s11 * s22 - s12 * s12 AS det FROM s),
c AS (SELECT *, (s22 * s1y - s12 * s2y) / det AS b1, (s11 * s2y - s12 * s1y) / det AS b2 FROM b
      WHERE n >= 4 AND s11 > 0 AND s22 > 0 AND det > 1e-12 * s11 * s22),
f AS (SELECT *, my - b1 * m1 - b2 * m2 AS b0, CASE WHEN syy > 0 THEN (b1 * s1y + b2 * s2y) / syy END AS r2 FROM c)
SELECT 'intercept' AS term, b0 AS coefficient, n AS n_rows, r2 FROM f
UNION ALL SELECT 'crime_rate', b1, n, r2 FROM f
UNION ALL SELECT 'income', b2, n, r2 FROM f
"""
