"""Recorded crime: the silver crime table and analyses over it.

Raw rows are per departement, year and offence indicator. Counts of all
indicators and counting units are added together (as the silver table has
always done), and rates are averaged without weights. NaN rates and null
counts (suppressed figures) are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.functions.numbers import nan_to_null
from areastats.operators.aggregate import group_measures


def crime_by_area_year(records: DataFrame) -> DataFrame:
    """Sum of counts and mean per-thousand rate per departement and year."""
    return group_measures(records, ["Code_departement", "annee"], {"nombre": "delinquance_nombre"},
                          {"taux_pour_mille": "delinquance_taux_pour_mille"})


def estimate_suppressed_counts(records: DataFrame, weight: float = 20.0) -> DataFrame:
    """Estimated offences of every cell: departement, year, indicator and counting unit.

    ``nombre`` is null where the source withholds a count. The estimate takes the
    indicator's offences per inhabitant in all other cells, the cell's
    population, and how far the departement's other counts of that year lie above
    or below what their own indicators suggest; ``weight`` is the number of
    cells that speak for an average departement. A cell's own count takes no
    part in its estimate, so errors on known cells tell how good the others are.
    Rows without a departement are left out, identical rows count once.
    """
    cell = ["Code_departement", "annee", "indicateur", "unite_de_compte"]
    rows = records.where(F.col("Code_departement").isNotNull()).dropDuplicates()
    cells = rows.groupBy(*cell).agg(F.when(F.count("nombre") == F.count("*"), F.sum("nombre")).alias("nombre"),
                                    F.max("insee_pop").cast("double").alias("people"))
    known = cells.where(F.col("nombre").isNotNull())
    kinds = known.groupBy("indicateur", "unite_de_compte").agg(F.sum("nombre").alias("all_counts"), F.sum("people").alias("all_people"))
    both = cells.join(kinds, ["indicateur", "unite_de_compte"], "left")
    suggested = F.col("people") * F.col("all_counts") / F.col("all_people")
    both = both.withColumn("suggested", F.when(F.col("nombre").isNotNull() & (F.col("all_people") > 0), suggested))
    areas = both.groupBy("Code_departement", "annee").agg(F.sum(F.when(F.col("suggested").isNotNull(), F.col("nombre"))).alias("area_counts"),
                                                          F.sum("suggested").alias("area_suggested"), F.count("suggested").alias("area_cells"))
    own, own_people = F.coalesce("nombre", F.lit(0)), F.when(F.col("nombre").isNotNull(), F.col("people")).otherwise(0.0)
    others = F.col("all_people") - own_people
    naive = F.when(others > 0, F.col("people") * (F.col("all_counts") - own) / others)
    known_here = F.col("suggested").isNotNull()
    counts = F.col("area_counts") - F.when(known_here, own).otherwise(0)
    expected = F.col("area_suggested") - F.when(known_here, F.col("suggested")).otherwise(0.0)
    n = F.col("area_cells") - F.when(known_here, 1).otherwise(0)
    level = F.when((n > 0) & (expected > 0), (n * counts / expected + weight) / (n + weight)).otherwise(1.0)
    return both.join(areas, ["Code_departement", "annee"]).select(*cell, "nombre", (naive * level).alias("estimate"))


CRIME_BY_AREA_YEAR_SQL = """
SELECT Code_departement, CAST(annee AS INTEGER) AS annee,
       CAST(COALESCE(SUM(nombre), 0) AS BIGINT) AS delinquance_nombre,
       AVG(CASE WHEN NOT isnan(taux_pour_mille) THEN taux_pour_mille END) AS delinquance_taux_pour_mille
FROM crime_records
WHERE Code_departement IS NOT NULL AND annee IS NOT NULL
GROUP BY Code_departement, annee
"""


def crime_rollup_by_region(records: DataFrame) -> DataFrame:
    """Counts per year by departement, by region and nationally (grouping sets)."""
    base = records.where(F.col("annee").isNotNull())
    # grouping_id bits: annee 4, Code_region 2, Code_departement 1; 7 is the grand total.
    rolled = base.rollup("annee", "Code_region", "Code_departement").agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum("nombre"), F.lit(0)).cast("bigint").alias("nombre"),
        F.avg(nan_to_null("taux_pour_mille")).alias("taux_mean"),
        F.count(F.lit(1)).alias("n_rows"))
    level = (F.when(F.col("_gid") == 0, "departement").when(F.col("_gid") == 1, "region").otherwise("national"))
    return rolled.where(F.col("_gid") != 7).select(
        level.alias("level"), "annee", "Code_region", "Code_departement", "nombre", "taux_mean", "n_rows")


CRIME_ROLLUP_BY_REGION_SQL = """
SELECT CASE GROUPING(Code_region, Code_departement) WHEN 0 THEN 'departement' WHEN 1 THEN 'region'
       ELSE 'national' END AS level,
       CAST(annee AS INTEGER) AS annee, Code_region, Code_departement,
       CAST(COALESCE(SUM(nombre), 0) AS BIGINT) AS nombre,
       AVG(CASE WHEN NOT isnan(taux_pour_mille) THEN taux_pour_mille END) AS taux_mean,
       COUNT(*) AS n_rows
FROM crime_records WHERE annee IS NOT NULL
GROUP BY GROUPING SETS ((annee, Code_region, Code_departement), (annee, Code_region), (annee))
"""


def crime_by_indicator_year(records: DataFrame) -> DataFrame:
    """National counts per indicator, counting unit and year, with a national rate."""
    counted = F.col("nombre").isNotNull()
    agg = (records.where(F.col("annee").isNotNull())
           .groupBy("indicateur", "unite_de_compte", "annee")
           .agg(F.coalesce(F.sum("nombre"), F.lit(0)).cast("bigint").alias("nombre"),
                F.countDistinct("Code_departement").alias("n_departements"),
                F.sum(F.when(counted, F.col("insee_pop"))).cast("bigint").alias("population")))
    rate = F.when(F.col("population").isNotNull() & (F.col("population") != 0),
                  F.col("nombre") / F.col("population") * 1000.0)
    return agg.select("indicateur", "unite_de_compte", "annee", "nombre", "n_departements", "population",
                      rate.alias("taux_national"))


CRIME_BY_INDICATOR_YEAR_SQL = """
SELECT indicateur, unite_de_compte, CAST(annee AS INTEGER) AS annee,
       CAST(COALESCE(SUM(nombre), 0) AS BIGINT) AS nombre,
       COUNT(DISTINCT Code_departement) AS n_departements,
       CAST(SUM(CASE WHEN nombre IS NOT NULL THEN insee_pop END) AS BIGINT) AS population,
       CASE WHEN SUM(CASE WHEN nombre IS NOT NULL THEN insee_pop END) <> 0
            THEN COALESCE(SUM(nombre), 0) / SUM(CASE WHEN nombre IS NOT NULL THEN insee_pop END) * 1000.0 END
            AS taux_national
FROM crime_records WHERE annee IS NOT NULL
GROUP BY indicateur, unite_de_compte, annee
"""


def crime_year_over_year(silver: DataFrame) -> DataFrame:
    """Each departement-year against the departement's previous available year."""
    w = Window.partitionBy("Code_departement").orderBy("annee")
    prev_annee = F.lag("annee").over(w)
    prev_nombre = F.lag("delinquance_nombre").over(w)
    prev_taux = F.lag("delinquance_taux_pour_mille").over(w)
    s = silver.select("Code_departement", "annee", F.col("delinquance_nombre").alias("nombre"),
                      prev_annee.alias("prev_annee"), prev_nombre.alias("prev_nombre"),
                      (F.col("delinquance_taux_pour_mille") - prev_taux).alias("taux_delta"))
    delta = F.col("nombre") - F.col("prev_nombre")
    pct = F.when(F.col("prev_nombre") != 0, delta / F.col("prev_nombre"))
    return s.select("Code_departement", "annee", "nombre", "prev_annee", "prev_nombre",
                    delta.alias("delta"), pct.cast("double").alias("pct_change"), "taux_delta")


CRIME_YEAR_OVER_YEAR_SQL = f"""
WITH s AS ({CRIME_BY_AREA_YEAR_SQL}),
l AS (
  SELECT Code_departement, annee, delinquance_nombre AS nombre,
         LAG(annee) OVER w AS prev_annee, LAG(delinquance_nombre) OVER w AS prev_nombre,
         delinquance_taux_pour_mille - LAG(delinquance_taux_pour_mille) OVER w AS taux_delta
  FROM s WINDOW w AS (PARTITION BY Code_departement ORDER BY annee))
SELECT Code_departement, annee, nombre, prev_annee, prev_nombre,
       CAST(nombre - prev_nombre AS BIGINT) AS delta,
       CASE WHEN prev_nombre <> 0 THEN (nombre - prev_nombre) / prev_nombre END AS pct_change,
       taux_delta
FROM l
"""


def crime_rate_outliers(silver: DataFrame, k: float = 2.0, min_years: int = 3) -> DataFrame:
    """Departement-years whose mean rate is more than ``k`` population std-devs off."""
    rated = silver.where(F.col("delinquance_taux_pour_mille").isNotNull()).select(
        "Code_departement", "annee", F.col("delinquance_taux_pour_mille").alias("rate"))
    w = Window.partitionBy("Code_departement")
    stats = rated.select("*", F.avg("rate").over(w).alias("mean_rate"),
                         F.stddev_pop("rate").over(w).alias("std_rate"), F.count(F.lit(1)).over(w).alias("_n"))
    out = stats.where((F.col("_n") >= min_years) & (F.col("std_rate") > 0)
                      & (F.abs(F.col("rate") - F.col("mean_rate")) > k * F.col("std_rate")))
    return out.select("Code_departement", "annee", "rate", "mean_rate", "std_rate",
                      ((F.col("rate") - F.col("mean_rate")) / F.col("std_rate")).alias("z"))


CRIME_RATE_OUTLIERS_SQL = f"""
WITH s AS ({CRIME_BY_AREA_YEAR_SQL}),
r AS (SELECT Code_departement, annee, delinquance_taux_pour_mille AS rate FROM s
      WHERE delinquance_taux_pour_mille IS NOT NULL),
t AS (SELECT *, AVG(rate) OVER (PARTITION BY Code_departement) AS mean_rate,
             STDDEV_POP(rate) OVER (PARTITION BY Code_departement) AS std_rate,
             COUNT(*) OVER (PARTITION BY Code_departement) AS n FROM r)
SELECT Code_departement, annee, rate, mean_rate, std_rate, (rate - mean_rate) / std_rate AS z
FROM t WHERE n >= 3 AND std_rate > 0 AND ABS(rate - mean_rate) > 2 * std_rate
"""


def top_areas_by_crime_rate(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` departements with the highest mean rate in each year."""
    w = Window.partitionBy("annee").orderBy(F.col("rate").desc(), F.col("Code_departement").asc())
    rated = silver.where(F.col("delinquance_taux_pour_mille").isNotNull()).select(
        "annee", "Code_departement", F.col("delinquance_taux_pour_mille").alias("rate"))
    return (rated.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= n)
            .select("annee", F.col("rank").cast("int").alias("rank"), "Code_departement", "rate"))


TOP_AREAS_BY_CRIME_RATE_SQL = f"""
WITH s AS ({CRIME_BY_AREA_YEAR_SQL}),
r AS (SELECT annee, Code_departement, delinquance_taux_pour_mille AS rate,
             ROW_NUMBER() OVER (PARTITION BY annee ORDER BY delinquance_taux_pour_mille DESC,
                                Code_departement ASC) AS rank
      FROM s WHERE delinquance_taux_pour_mille IS NOT NULL)
SELECT annee, CAST(rank AS INTEGER) AS rank, Code_departement, rate FROM r WHERE rank <= 10
"""


def crime_rate_percentiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rates per year (rank error 1/accuracy)."""
    rated = records.where(F.col("annee").isNotNull() & F.col("taux_pour_mille").isNotNull()
                          & ~F.isnan("taux_pour_mille"))
    q = F.percentile_approx("taux_pour_mille", [0.5, 0.9, 0.99], accuracy)
    return (rated.groupBy("annee").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("annee", "n_rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def validate_crime_records(records: DataFrame) -> DataFrame:
    """Every record with the first broken rule in ``reason`` (null when it passes)."""
    t = F.col("taux_pour_mille")
    reason = (F.when(F.col("Code_departement").isNull(), "null_code")
              .when(F.col("annee").isNull(), "null_annee")
              .when(F.col("nombre") < 0, "negative_nombre")
              .when(F.isnan(t), "nan_rate")
              .when(t.isNotNull() & ~F.isnan(t) & F.col("nombre").isNull(), "rate_without_count"))
    return records.withColumn("reason", reason)


VALIDATE_CRIME_RECORDS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN Code_departement IS NULL THEN 'null_code'
                 WHEN annee IS NULL THEN 'null_annee'
                 WHEN nombre < 0 THEN 'negative_nombre'
                 WHEN isnan(taux_pour_mille) THEN 'nan_rate'
                 WHEN taux_pour_mille IS NOT NULL AND nombre IS NULL THEN 'rate_without_count' END AS reason
  FROM crime_records) WHERE reason IS NOT NULL
"""
