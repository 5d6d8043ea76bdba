"""Jobs over the flat API observations: age bands, income, activity status.

All of them start from the observations of the current API pages
(``areastats.sources.pages.observations``) and filter on the merged fields.
Departement rows are those whose ``GEO`` holds a ``DEP`` token; small-area
rows have ``IRIS`` as level token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.functions.numbers import INTEGER_PATTERN, cast_strict_int, require_int
from areastats.functions.text import fold_text
from areastats.operators.lookup import build_lookup, lookup_join
from areastats.operators.reshape import pivot_unique
from areastats.sources.pages import OBSERVATIONS_SQL, field_is, field_sql, geo_token, has_geo_token

_VALUE_PATH = "'$.measures.OBS_VALUE_NIVEAU.value'"

AGE_BANDS = {"Y15T24": "age_moyen_entre15et24", "Y25T54": "age_moyen_entre25et54", "Y_GE55": "age_moyen_plus55"}
ALL_LEVEL_BANDS = {"Y_LT15": "y_lt15", "Y15T24": "y15t24", "Y25T54": "y25t54", "Y_GE55": "y_ge55", "Y_GE15": "y_ge15"}
ACTIVITY_BANDS = {"Y15T24": "population_active_entre15et24", "Y25T54": "population_active_entre25et54",
                  "Y55T64": "population_active_entre55et64"}
# Employment status codes of the activity job: employed, retired, student,
# homemaker, other inactive.
ACTIVITY_STATUSES = ["1", "31", "33", "35", "36"]
RAKE_BANDS = ["Y15T24", "Y25T54", "Y_GE55"]


def _f(name: str) -> Column:
    return F.col("fields")[name]


def _with_year(rows: DataFrame, offset: int = 0) -> DataFrame:
    """Add ``annee``, the year of each observation plus ``offset``; fails on one without an integer year."""
    return require_int(rows, _f("TIME_PERIOD"), "TIME_PERIOD").withColumn("annee", cast_strict_int(_f("TIME_PERIOD"), "TIME_PERIOD") + offset)


def population_totals(obs: DataFrame) -> DataFrame:
    """Population-by-age observations for both sexes and all social categories."""
    return obs.where((F.col("dataset") == "population_age") & field_is("SEX", "_T") & field_is("PCS", "_T"))


def population_by_age_band(obs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Departement x census year with the three age-band counts (no aggregation), for each value of the columns ``by``."""
    dep = _with_year(population_totals(obs).where(has_geo_token("DEP"))).select(
        *by, F.element_at(F.split(_f("GEO"), "-"), -1).alias("Code_departement"), "annee", _f("AGE").alias("AGE"), "value")
    return pivot_unique(dep, [*by, "Code_departement", "annee"], "AGE", "value", AGE_BANDS, "age band")


def pivot_age_bands_all_levels(obs: DataFrame) -> DataFrame:
    """Geography x year at every level with the five age-band counts."""
    rows = _with_year(population_totals(obs)).select(_f("GEO").alias("GEO"), "annee", _f("AGE").alias("AGE"), "value")
    wide = pivot_unique(rows, ["GEO", "annee"], "AGE", "value", ALL_LEVEL_BANDS, "age band")
    return wide.select("GEO", "annee", F.get(F.split("GEO", "-"), 1).alias("level"), *ALL_LEVEL_BANDS.values())


def age_band_shares(obs: DataFrame) -> DataFrame:
    """Each band's share of the population aged 15 and over, per departement and year."""
    dep = _with_year(population_totals(obs).where(has_geo_token("DEP"))).select(
        F.element_at(F.split(_f("GEO"), "-"), -1).alias("Code_departement"), "annee", _f("AGE").alias("age"), "value")
    bands = (dep.where(F.col("age").isin(list(AGE_BANDS)))
             .groupBy("Code_departement", "annee", "age").agg(F.sum("value").alias("value")))
    totals = (dep.where(F.col("age") == "Y_GE15").groupBy("Code_departement", "annee")
              .agg(F.sum("value").alias("total")))
    joined = bands.join(totals, ["Code_departement", "annee"], "left")
    share = F.when(F.col("total") != 0, F.col("value") / F.col("total"))
    return joined.select("Code_departement", "annee", "age", "value", "total", share.alias("share"))


def income_rows(obs: DataFrame) -> DataFrame:
    return obs.where((F.col("dataset") == "living_standard") & field_is("FILOSOFI_MEASURE", "MED_SL")
                     & field_is("TPH_FISCAL", "_T") & field_is("UNIT_MEASURE", "EUR_YR"))


def income_by_area_year(obs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Median standard of living per departement observation (repeats kept), with the columns ``by``."""
    return _with_year(income_rows(obs).where(has_geo_token("DEP"))).select(
        *by, geo_token(2).alias("Code_departement"), "annee", F.col("value").alias("revenu_moyen"))


def income_interdecile_ratio(obs: DataFrame) -> DataFrame:
    """Ninth over first decile of standard of living per geography and period."""
    rows = obs.where((F.col("dataset") == "living_standard") & field_is("TPH_FISCAL", "_T"))
    m = _f("FILOSOFI_MEASURE")
    agg = rows.groupBy(_f("GEO").alias("GEO"), _f("TIME_PERIOD").alias("TIME_PERIOD")).agg(
        F.avg(F.when(m == "D1_SL", F.col("value"))).alias("d1"),
        F.avg(F.when(m == "D9_SL", F.col("value"))).alias("d9"),
        F.avg(F.when(m == "MED_SL", F.col("value"))).alias("med"))
    return agg.where(F.col("d1").isNotNull() & F.col("d9").isNotNull() & (F.col("d1") > 0)).select(
        "GEO", "TIME_PERIOD", F.get(F.split("GEO", "-"), 1).alias("level"), "d1", "d9", "med",
        (F.col("d9") / F.col("d1")).alias("ratio"))


def iris_departement(code: Column) -> Column:
    """Departement of a small-area code: three characters overseas ('97...'), else two."""
    return F.when(code.startswith("97"), F.substring(code, 1, 3)).otherwise(F.substring(code, 1, 2))


def approx_income_quantiles_by_department(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of small-area median incomes."""
    rows = obs.where((F.col("dataset") == "living_standard") & (geo_token(1) == "IRIS")
                     & field_is("FILOSOFI_MEASURE", "MED_SL") & field_is("TPH_FISCAL", "_T")
                     & F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy(iris_departement(geo_token(2)).alias("Code_departement"),
                         _f("TIME_PERIOD").alias("TIME_PERIOD"))
            .agg(F.count(F.lit(1)).alias("n_areas"), q.alias("_q"))
            .select("Code_departement", "TIME_PERIOD", "n_areas", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def fine_and_departement(obs: DataFrame) -> DataFrame:
    """Population-by-age rows with an integer year, tagged fine (IRIS) or departement."""
    year = F.when(_f("TIME_PERIOD").rlike(INTEGER_PATTERN), _f("TIME_PERIOD").try_cast("int"))
    rows = population_totals(obs).select("fields", "value", year.alias("annee"), geo_token(1).alias("_level"),
                                         geo_token(2).alias("_code")).where(F.col("annee").isNotNull())
    fine = rows.where(F.col("_level") == "IRIS").select(
        iris_departement(F.col("_code")).alias("Code_departement"), "annee", _f("AGE").alias("age"),
        _f("GEO").alias("GEO"), "value", F.lit(True).alias("fine"))
    dep = rows.where(F.col("_level") == "DEP").select(
        F.col("_code").alias("Code_departement"), "annee", _f("AGE").alias("age"),
        _f("GEO").alias("GEO"), "value", F.lit(False).alias("fine"))
    return fine.unionByName(dep)


def iris_department_reconciliation(obs: DataFrame) -> DataFrame:
    """Small-area sums against departement figures per departement, year and band."""
    rows = fine_and_departement(obs)
    agg = rows.groupBy("Code_departement", "annee", "age").agg(
        F.sum(F.when(F.col("fine"), F.col("value"))).alias("iris_sum"),
        F.count_if(F.col("fine")).alias("n_iris"),
        F.sum(F.when(~F.col("fine"), F.col("value"))).alias("dep_value"))
    return agg.select("Code_departement", "annee", "age", "iris_sum", "n_iris", "dep_value",
                      (F.col("dep_value") - F.col("iris_sum")).alias("gap"))


def activity_rows(obs: DataFrame) -> DataFrame:
    return obs.where((F.col("dataset") == "activity_status") & has_geo_token("DEP")
                     & field_is("SEX", "_T") & field_is("EDUC", "_T"))


def activity_by_status_code(obs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Departement x (year - 1) x status code with three age bands (0 when absent), for each value of the columns ``by``."""
    rows = _with_year(activity_rows(obs).where(_f("EMPSTA_ENQ").isin(ACTIVITY_STATUSES) & geo_token(2).isNotNull()), -1).select(
        *by, geo_token(2).alias("Code_departement"), "annee",
        _f("EMPSTA_ENQ").alias("EMPSTA_ENQ"), _f("AGE").alias("AGE"), "value")
    wide = pivot_unique(rows, [*by, "Code_departement", "annee", "EMPSTA_ENQ"], "AGE", "value", ACTIVITY_BANDS,
                        "age band")
    return wide.fillna(0.0, subset=list(ACTIVITY_BANDS.values()))


def activity_by_status_age(obs: DataFrame, status_lookup: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The activity table by status code, with the status's label in place of its code."""
    wide = activity_by_status_code(obs, by)
    labels = build_lookup(status_lookup, "EMPSTA_ENQ", ["Statut_emploi"])
    labelled = lookup_join(wide, fold_text(F.col("EMPSTA_ENQ")), labels)
    return labelled.select(*by, "Code_departement", "annee", "Statut_emploi", *ACTIVITY_BANDS.values())


def activity_long_by_band(wide: DataFrame) -> DataFrame:
    """The activity table back to one row per band."""
    from areastats.operators.reshape import unpivot

    return unpivot(wide, ["Code_departement", "annee", "Statut_emploi"],
                   {v: k for k, v in ACTIVITY_BANDS.items()}, "age", "value")


def employment_rate_by_area(obs: DataFrame) -> DataFrame:
    """Employed share of all statuses per departement, year - 1 and age band."""
    rows = _with_year(activity_rows(obs).where(_f("AGE").isin(list(ACTIVITY_BANDS)) & geo_token(2).isNotNull()), -1).select(
        geo_token(2).alias("Code_departement"), "annee", _f("AGE").alias("age"),
        _f("EMPSTA_ENQ").alias("status"), "value")
    agg = rows.groupBy("Code_departement", "annee", "age").agg(
        F.coalesce(F.sum(F.when(F.col("status") == "1", F.col("value"))), F.lit(0.0)).alias("employed"),
        F.sum("value").alias("population"))
    rate = F.when(F.col("population") != 0, F.col("employed") / F.col("population"))
    return agg.select("Code_departement", "annee", "age", "employed", "population", rate.alias("rate"))


# --- the same jobs in SQL (DuckDB), for checking them ------------------------------

def _fields(*names: str) -> str:
    return ", ".join(f"{field_sql(n)} AS f_{n}" for n in names)


_DEP = "list_contains(string_split(f_GEO, '-'), 'DEP')"

POPULATION_BY_AGE_BAND_SQL = f"""
WITH {OBSERVATIONS_SQL},
p AS (SELECT string_split(f_GEO, '-')[-1] AS Code_departement, CAST(f_TIME_PERIOD AS INTEGER) AS annee,
             f_AGE AS age, value
      FROM (SELECT dataset, value, {_fields("GEO", "TIME_PERIOD", "AGE", "SEX", "PCS")} FROM obs)
      WHERE dataset = 'population_age' AND f_SEX = '_T' AND f_PCS = '_T' AND {_DEP})
SELECT Code_departement, annee,
  MAX(value) FILTER (WHERE age = 'Y15T24') AS age_moyen_entre15et24,
  MAX(value) FILTER (WHERE age = 'Y25T54') AS age_moyen_entre25et54,
  MAX(value) FILTER (WHERE age = 'Y_GE55') AS age_moyen_plus55
FROM p GROUP BY Code_departement, annee
HAVING COUNT(*) FILTER (WHERE age = 'Y15T24') <= 1 AND COUNT(*) FILTER (WHERE age = 'Y25T54') <= 1
   AND COUNT(*) FILTER (WHERE age = 'Y_GE55') <= 1
"""

INCOME_BY_AREA_YEAR_SQL = f"""
WITH {OBSERVATIONS_SQL}
SELECT string_split(f_GEO, '-')[3] AS Code_departement, CAST(f_TIME_PERIOD AS INTEGER) AS annee,
       value AS revenu_moyen
FROM (SELECT dataset, value, {_fields("GEO", "TIME_PERIOD", "FILOSOFI_MEASURE", "TPH_FISCAL", "UNIT_MEASURE")}
      FROM obs)
WHERE dataset = 'living_standard' AND f_FILOSOFI_MEASURE = 'MED_SL' AND f_TPH_FISCAL = '_T'
  AND f_UNIT_MEASURE = 'EUR_YR' AND {_DEP}
"""

ACTIVITY_BY_STATUS_AGE_SQL = f"""
WITH {OBSERVATIONS_SQL},
a AS (SELECT string_split(f_GEO, '-')[3] AS Code_departement, CAST(f_TIME_PERIOD AS INTEGER) - 1 AS annee,
             f_EMPSTA_ENQ AS code, f_AGE AS age, value
      FROM (SELECT dataset, value, {_fields("GEO", "TIME_PERIOD", "EMPSTA_ENQ", "AGE", "SEX", "EDUC")} FROM obs)
      WHERE dataset = 'activity_status' AND f_SEX = '_T' AND f_EDUC = '_T' AND {_DEP}
        AND f_EMPSTA_ENQ IN ('1', '31', '33', '35', '36') AND string_split(f_GEO, '-')[3] IS NOT NULL),
w AS (SELECT Code_departement, annee, code,
        COALESCE(MAX(value) FILTER (WHERE age = 'Y15T24'), 0.0) AS population_active_entre15et24,
        COALESCE(MAX(value) FILTER (WHERE age = 'Y25T54'), 0.0) AS population_active_entre25et54,
        COALESCE(MAX(value) FILTER (WHERE age = 'Y55T64'), 0.0) AS population_active_entre55et64
      FROM a GROUP BY ALL),
l AS (SELECT key, Statut_emploi FROM (
        SELECT strip_accents(lower(EMPSTA_ENQ)) AS key, Statut_emploi,
               ROW_NUMBER() OVER (PARTITION BY strip_accents(lower(EMPSTA_ENQ))
                                  ORDER BY pos DESC, Statut_emploi DESC) AS rn
        FROM status_lookup WHERE EMPSTA_ENQ IS NOT NULL) WHERE rn = 1)
SELECT w.Code_departement, w.annee, l.Statut_emploi, population_active_entre15et24,
       population_active_entre25et54, population_active_entre55et64
FROM w LEFT JOIN l ON strip_accents(lower(w.code)) = l.key
"""

OBSERVATION_COLUMNS_SQL = f"""
WITH {OBSERVATIONS_SQL},
k AS (SELECT url, obs_index, dataset, unnest(json_keys(o, '$.dimensions')) AS field FROM obs
      WHERE json_type(o, '$.dimensions') = 'OBJECT'
      UNION
      SELECT url, obs_index, dataset, unnest(json_keys(o, '$.attributes')) AS field FROM obs
      WHERE json_type(o, '$.attributes') = 'OBJECT')
SELECT dataset, field, COUNT(*) AS n_observations FROM k GROUP BY dataset, field
"""

_POP = f"""
pop AS (SELECT f_GEO, f_TIME_PERIOD, f_AGE, value FROM (
          SELECT dataset, value, {_fields("GEO", "TIME_PERIOD", "AGE", "SEX", "PCS")} FROM obs)
        WHERE dataset = 'population_age' AND f_SEX = '_T' AND f_PCS = '_T')
"""

PIVOT_AGE_BANDS_ALL_LEVELS_SQL = f"""
WITH {OBSERVATIONS_SQL}, {_POP}
SELECT f_GEO AS GEO, CAST(f_TIME_PERIOD AS INTEGER) AS annee, string_split(f_GEO, '-')[2] AS level,
  MAX(value) FILTER (WHERE f_AGE = 'Y_LT15') AS y_lt15, MAX(value) FILTER (WHERE f_AGE = 'Y15T24') AS y15t24,
  MAX(value) FILTER (WHERE f_AGE = 'Y25T54') AS y25t54, MAX(value) FILTER (WHERE f_AGE = 'Y_GE55') AS y_ge55,
  MAX(value) FILTER (WHERE f_AGE = 'Y_GE15') AS y_ge15
FROM pop GROUP BY f_GEO, CAST(f_TIME_PERIOD AS INTEGER)
"""

AGE_BAND_SHARES_SQL = f"""
WITH {OBSERVATIONS_SQL}, {_POP},
d AS (SELECT string_split(f_GEO, '-')[-1] AS Code_departement, CAST(f_TIME_PERIOD AS INTEGER) AS annee,
             f_AGE AS age, value FROM pop WHERE list_contains(string_split(f_GEO, '-'), 'DEP')),
b AS (SELECT Code_departement, annee, age, SUM(value) AS value FROM d
      WHERE age IN ('Y15T24', 'Y25T54', 'Y_GE55') GROUP BY ALL),
t AS (SELECT Code_departement, annee, SUM(value) AS total FROM d WHERE age = 'Y_GE15' GROUP BY ALL)
SELECT b.Code_departement, b.annee, b.age, b.value, t.total,
       CASE WHEN t.total <> 0 THEN b.value / t.total END AS share
FROM b LEFT JOIN t USING (Code_departement, annee)
"""

_ACT = f"""
act AS (SELECT string_split(f_GEO, '-')[3] AS Code_departement, CAST(f_TIME_PERIOD AS INTEGER) - 1 AS annee,
               f_AGE AS age, f_EMPSTA_ENQ AS status, value
        FROM (SELECT dataset, value, {_fields("GEO", "TIME_PERIOD", "EMPSTA_ENQ", "AGE", "SEX", "EDUC")} FROM obs)
        WHERE dataset = 'activity_status' AND f_SEX = '_T' AND f_EDUC = '_T' AND {_DEP}
          AND f_AGE IN ('Y15T24', 'Y25T54', 'Y55T64') AND string_split(f_GEO, '-')[3] IS NOT NULL)
"""

EMPLOYMENT_RATE_BY_AREA_SQL = f"""
WITH {OBSERVATIONS_SQL}, {_ACT},
a AS (SELECT Code_departement, annee, age, COALESCE(SUM(value) FILTER (WHERE status = '1'), 0.0) AS employed,
             SUM(value) AS population FROM act GROUP BY ALL)
SELECT *, CASE WHEN population <> 0 THEN employed / population END AS rate FROM a
"""

IRIS_DEPARTMENT_RECONCILIATION_SQL = f"""
WITH {OBSERVATIONS_SQL}, {_POP},
y AS (SELECT *, string_split(f_GEO, '-')[2] AS lvl, string_split(f_GEO, '-')[3] AS code,
             TRY_CAST(f_TIME_PERIOD AS INTEGER) AS annee
      FROM pop WHERE regexp_full_match(f_TIME_PERIOD, '[+-]?[0-9]+')),
r AS (SELECT CASE WHEN lvl = 'IRIS' THEN (CASE WHEN starts_with(code, '97') THEN code[1:3] ELSE code[1:2] END)
                  ELSE code END AS Code_departement, annee, f_AGE AS age, lvl = 'IRIS' AS fine, value
      FROM y WHERE lvl IN ('IRIS', 'DEP')),
a AS (SELECT Code_departement, annee, age, SUM(value) FILTER (WHERE fine) AS iris_sum,
             COUNT(*) FILTER (WHERE fine) AS n_iris, SUM(value) FILTER (WHERE NOT fine) AS dep_value
      FROM r GROUP BY ALL)
SELECT *, dep_value - iris_sum AS gap FROM a
"""

INCOME_INTERDECILE_RATIO_SQL = f"""
WITH {OBSERVATIONS_SQL},
a AS (SELECT f_GEO AS GEO, f_TIME_PERIOD AS TIME_PERIOD,
             AVG(value) FILTER (WHERE f_FILOSOFI_MEASURE = 'D1_SL') AS d1,
             AVG(value) FILTER (WHERE f_FILOSOFI_MEASURE = 'D9_SL') AS d9,
             AVG(value) FILTER (WHERE f_FILOSOFI_MEASURE = 'MED_SL') AS med
      FROM (SELECT dataset, value, {_fields("GEO", "TIME_PERIOD", "FILOSOFI_MEASURE", "TPH_FISCAL")} FROM obs)
      WHERE dataset = 'living_standard' AND f_TPH_FISCAL = '_T' GROUP BY ALL)
SELECT GEO, TIME_PERIOD, string_split(GEO, '-')[2] AS level, d1, d9, med, d9 / d1 AS ratio
FROM a WHERE d1 IS NOT NULL AND d9 IS NOT NULL AND d1 > 0
"""

OBSERVATION_QUALITY_REPORT_SQL = f"""
WITH {OBSERVATIONS_SQL},
k AS (SELECT *, json_type(o, {_VALUE_PATH}) AS vt,
             json_type(o, '$.attributes') = 'OBJECT' AS has_attrs FROM obs)
SELECT dataset, COUNT(*) AS n_observations,
  COUNT(*) FILTER (WHERE vt IS NULL) AS n_value_absent,
  COUNT(*) FILTER (WHERE vt = 'NULL') AS n_value_null,
  COUNT(*) FILTER (WHERE vt = 'VARCHAR') AS n_value_text,
  COUNT(*) FILTER (WHERE vt = 'VARCHAR' AND NOT regexp_full_match(json_extract_string(o, {_VALUE_PATH}),
                   '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS n_value_unparsed,
  COUNT(*) FILTER (WHERE has_attrs AND json_type(o, '$.dimensions') = 'OBJECT' AND
                   len(list_intersect(json_keys(o, '$.attributes'), json_keys(o, '$.dimensions'))) > 0) AS n_override,
  COUNT(*) FILTER (WHERE has_attrs IS NOT TRUE) AS n_no_attributes
FROM k GROUP BY dataset
"""

INCOME_RANK_BY_YEAR_SQL = f"""
WITH i AS ({INCOME_BY_AREA_YEAR_SQL}),
a AS (SELECT Code_departement, annee, AVG(revenu_moyen) AS income FROM i
      WHERE Code_departement IS NOT NULL AND revenu_moyen IS NOT NULL GROUP BY ALL)
SELECT Code_departement, annee, income,
       CAST(DENSE_RANK() OVER (PARTITION BY annee ORDER BY income DESC) AS INTEGER) AS rank,
       CAST(COUNT(*) OVER (PARTITION BY annee) AS INTEGER) AS n_areas,
       income / MEDIAN(income) OVER (PARTITION BY annee) AS pct_of_median
FROM a
"""

ACTIVITY_LONG_BY_BAND_SQL = f"""
WITH w AS ({ACTIVITY_BY_STATUS_AGE_SQL})
SELECT Code_departement, annee, Statut_emploi, 'Y15T24' AS age, population_active_entre15et24 AS value FROM w
UNION ALL SELECT Code_departement, annee, Statut_emploi, 'Y25T54', population_active_entre25et54 FROM w
UNION ALL SELECT Code_departement, annee, Statut_emploi, 'Y55T64', population_active_entre55et64 FROM w
"""

INCOME_BY_AREA_YEAR_ORDERED_SQL = f"""
WITH i AS ({INCOME_BY_AREA_YEAR_SQL})
SELECT ROW_NUMBER() OVER (ORDER BY
         CASE WHEN Code_departement = '2A' THEN 1000 WHEN Code_departement = '2B' THEN 1001
              WHEN regexp_full_match(Code_departement, '[0-9]+') THEN CAST(Code_departement AS BIGINT) END ASC NULLS LAST,
         Code_departement ASC NULLS LAST, annee ASC NULLS LAST, revenu_moyen ASC NULLS LAST) AS position, *
FROM i
"""
