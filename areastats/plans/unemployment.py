"""Quarterly unemployment rates from decoded workbook grids.

Each workbook release holds one grid per sheet; the departement sheet has a
``Code`` column and one column per quarter ``T<q>_<yyyy>``. Releases revise
recent quarters, so besides the annual means over every grid, the latest
release's figure per area and quarter is kept, and revisions are measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.operators.aggregate import annual_mean
from areastats.operators.grids import QUARTERLY_RATES_LONG_SQL, RELEASED_RATES_SQL, quarterly_rates_long


def unemployment_by_area_year(rows: DataFrame) -> DataFrame:
    """Mean of every parsable quarterly rate per departement and year, all grids together."""
    return annual_mean(quarterly_rates_long(rows), "Code_departement", "annee", "rate", "taux_chomage_taux_moyen")


def latest_unemployment_by_area_quarter(rows: DataFrame) -> DataFrame:
    """Per area and quarter, the rate of the most recent release (then file, then rate)."""
    rated = quarterly_rates_long(rows, releases=True).where(F.col("rate").isNotNull())
    best = F.max(F.struct("release_year", "release_quarter", "file", "rate", "release", "annee", "quarter"))
    return (rated.groupBy("Code_departement", "period").agg(best.alias("b"))
            .select("Code_departement", "period", F.col("b.annee").alias("annee"),
                    F.col("b.quarter").alias("quarter"), F.col("b.rate").alias("rate"),
                    F.col("b.release").alias("release"), F.col("b.file").alias("file")))


def unemployment_revisions(rows: DataFrame) -> DataFrame:
    """First and latest release rate per area and quarter given by two or more releases."""
    rated = quarterly_rates_long(rows, releases=True).where(F.col("rate").isNotNull())
    per_release = (rated.groupBy("Code_departement", "period", "release_year", "release_quarter", "release")
                   .agg(F.max(F.struct("file", "rate")).alias("b"))
                   .select("Code_departement", "period", "release_year", "release_quarter", "release",
                           F.col("b.rate").alias("rate")))
    key = F.struct("release_year", "release_quarter", "release", "rate")
    agg = per_release.groupBy("Code_departement", "period").agg(
        F.min(key).alias("first"), F.max(key).alias("latest"), F.count(F.lit(1)).cast("int").alias("n_releases"))
    return agg.where(F.col("n_releases") >= 2).select(
        "Code_departement", "period",
        F.col("first.release").alias("first_release"), F.col("first.rate").alias("first_rate"),
        F.col("latest.release").alias("latest_release"), F.col("latest.rate").alias("latest_rate"),
        (F.col("latest.rate") - F.col("first.rate")).alias("revision"), "n_releases")


def unemployment_rolling_four_quarters(latest: DataFrame) -> DataFrame:
    """Trailing mean over the quarter and the three calendar quarters before it."""
    pos = F.col("annee") * 4 + F.col("quarter")
    w = Window.partitionBy("Code_departement").orderBy(pos).rangeBetween(-3, 0)
    return latest.select("Code_departement", "period", "annee", "quarter", "rate",
                         F.avg("rate").over(w).alias("rolling_mean"),
                         F.count("rate").over(w).cast("int").alias("n_quarters"))


def unemployment_trend_forecast(annual: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares line per departement over its annual rates, and next year's forecast."""
    rated = annual.where(F.col("taux_chomage_taux_moyen").isNotNull()).select(
        "Code_departement", F.col("annee").cast("double").alias("x"),
        F.col("taux_chomage_taux_moyen").alias("y"), "annee")
    agg = rated.groupBy("Code_departement").agg(
        F.count(F.lit(1)).cast("int").alias("n_years"), F.covar_pop("x", "y").alias("sxy"),
        F.var_pop("x").alias("sxx"), F.var_pop("y").alias("syy"), F.avg("x").alias("mx"),
        F.avg("y").alias("my"), F.max("annee").alias("last_year"))
    slope = F.col("sxy") / F.col("sxx")
    intercept = F.col("my") - slope * F.col("mx")
    r2 = F.when(F.col("syy") > 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return agg.where((F.col("n_years") >= min_years) & (F.col("sxx") > 0)).select(
        "Code_departement", "n_years", slope.alias("slope"), intercept.alias("intercept"), "last_year",
        (F.col("last_year") + 1).alias("forecast_year"),
        (intercept + slope * (F.col("last_year") + 1)).alias("forecast"), r2.alias("r2"))


# --- the same jobs in SQL (DuckDB), for checking them ------------------------------

UNEMPLOYMENT_BY_AREA_YEAR_SQL = f"""
WITH q AS ({QUARTERLY_RATES_LONG_SQL})
SELECT Code_departement, annee, AVG(rate) AS taux_chomage_taux_moyen FROM q GROUP BY Code_departement, annee
"""

LATEST_UNEMPLOYMENT_BY_AREA_QUARTER_SQL = f"""
WITH {RELEASED_RATES_SQL}
SELECT Code_departement, period, annee, quarter, rate, release, file FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY Code_departement, period
                               ORDER BY ry DESC, rq DESC, file DESC, rate DESC) AS rn FROM rated) WHERE rn = 1
"""

UNEMPLOYMENT_REVISIONS_SQL = f"""
WITH {RELEASED_RATES_SQL},
per_release AS (SELECT * FROM (
  SELECT Code_departement, period, ry, rq, release, rate,
         ROW_NUMBER() OVER (PARTITION BY Code_departement, period, release ORDER BY file DESC, rate DESC) AS rn
  FROM rated) WHERE rn = 1),
ends AS (SELECT Code_departement, period, COUNT(*) AS n,
                arg_min(release, (ry, rq)) AS first_release, arg_min(rate, (ry, rq)) AS first_rate,
                arg_max(release, (ry, rq)) AS latest_release, arg_max(rate, (ry, rq)) AS latest_rate
         FROM per_release GROUP BY Code_departement, period)
SELECT Code_departement, period, first_release, first_rate, latest_release, latest_rate,
       latest_rate - first_rate AS revision, CAST(n AS INTEGER) AS n_releases
FROM ends WHERE n >= 2
"""

UNEMPLOYMENT_ROLLING_FOUR_QUARTERS_SQL = f"""
WITH l AS ({LATEST_UNEMPLOYMENT_BY_AREA_QUARTER_SQL})
SELECT Code_departement, period, annee, quarter, rate,
       AVG(rate) OVER w AS rolling_mean, CAST(COUNT(rate) OVER w AS INTEGER) AS n_quarters
FROM l WINDOW w AS (PARTITION BY Code_departement ORDER BY annee * 4 + quarter RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

UNEMPLOYMENT_TREND_FORECAST_SQL = f"""
WITH a AS ({UNEMPLOYMENT_BY_AREA_YEAR_SQL}),
r AS (SELECT Code_departement, COUNT(*) AS n, regr_slope(taux_chomage_taux_moyen, annee) AS b,
             regr_intercept(taux_chomage_taux_moyen, annee) AS a0, MAX(annee) AS last_year,
             var_pop(taux_chomage_taux_moyen) AS vy, corr(taux_chomage_taux_moyen, annee) AS c
      FROM a WHERE taux_chomage_taux_moyen IS NOT NULL GROUP BY Code_departement)
SELECT Code_departement, CAST(n AS INTEGER) AS n_years, b AS slope, a0 AS intercept, last_year,
       last_year + 1 AS forecast_year, a0 + b * (last_year + 1) AS forecast,
       CASE WHEN vy > 0 THEN c * c END AS r2
FROM r WHERE n >= 3
"""
