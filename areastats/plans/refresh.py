"""Silver tables of the statistics API day by day, and what each day's fetches changed in them.

A fetch is current from its UTC day until the day of the next valid fetch of its
url. An area's figures can only change on a day when one of its observations
starts or stops being current, so its rows are worked out for those days alone,
for all days at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from areastats.plans import observations as obs_plans
from areastats.sources.pages import fetch_times, fetches_at, flatten_observations, geo_token, has_geo_token

#: Table, its dataset, and how many years before the observed one its rows stand.
TABLES = {"population_by_age_band": ("population_age", 0), "income_by_area_year": ("living_standard", 0),
          "activity_by_status_age": ("activity_status", 1)}


def _utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def dated_observations(pages: DataFrame) -> DataFrame:
    """Departement observations of every fetch that ended a day as its page's current one, with the days ``since`` and ``until``.

    ``until`` is the first day on which they are no longer current, null for
    those that still are. Fetches without a time belong to no day and are left out.
    """
    timed = pages.where("fetched_at is not null")
    last = fetch_times(timed).groupBy("url", _utc_day(F.timestamp_micros("time")).alias("since")).agg(
        F.max("time").alias("time"), F.max_by("n_observations", "time").alias("n_observations"))
    until = F.lead("since").over(Window.partitionBy("url").orderBy("since"))
    versions = fetches_at(timed, last.withColumn("until", until))
    return flatten_observations(versions, ("since", "until")).where(has_geo_token("DEP"))


def silver_tables(observations: DataFrame, status_lookup: DataFrame, by: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The tables built from the statistics API, one of each for every value of the columns ``by``."""
    return {"population_by_age_band": obs_plans.population_by_age_band(observations, by),
            "income_by_area_year": obs_plans.income_by_area_year(observations, by),
            "activity_by_status_age": obs_plans.activity_by_status_age(observations, status_lookup, by)}


def _area_years(observations: DataFrame) -> DataFrame:
    """Add the area and year that decide which silver rows an observation belongs to."""
    last = F.element_at(F.split(F.col("fields")["GEO"], "-"), -1)
    return observations.withColumn("area", F.when(F.col("dataset") == "population_age", last).otherwise(geo_token(2))).withColumn(
        "year", F.col("fields")["TIME_PERIOD"].try_cast("int"))


def daily_changes(dated: DataFrame, status_lookup: DataFrame) -> DataFrame:
    """Areas and years whose silver rows differ between the end of a day and the end of the day before.

    Takes ``dated_observations``. Rows are compared as a collection: their order
    does not matter, repeats do, nulls are equal. Fails if a table can't be built
    for the end of one of the days. An empty page log gives no rows.
    """
    observed = _area_years(dated)
    turns = observed.select("dataset", "area", "year", F.explode(F.array("since", "until")).alias("day")).where("day is not null").distinct()
    o, t = observed.alias("o"), turns.alias("t")
    same = (F.col("o.dataset") == F.col("t.dataset")) & F.col("o.area").eqNullSafe(F.col("t.area")) & F.col("o.year").eqNullSafe(F.col("t.year"))
    current = (F.col("t.day") >= F.col("o.since")) & F.coalesce(F.col("t.day") < F.col("o.until"), F.lit(True))
    states = silver_tables(o.join(t, same & current).select("o.dataset", "o.fields", "o.value", "t.day"), status_lookup, ("day",))

    key = ["table", "Code_departement", "annee", "day"]
    parts = []
    for name, (dataset, earlier) in TABLES.items():
        figures = [c for c in states[name].columns if c not in key]
        rows = states[name].groupBy("day", "Code_departement", "annee", *figures).agg(F.count("*").alias("copies"))
        parts.append(rows.select(F.lit(name).alias("table"), "Code_departement", "annee", "day", "copies",
                                 F.to_json(F.struct(*figures), {"ignoreNullFields": "false"}).alias("row")))
        # A day that leaves an area without rows has to show up as well.
        parts.append(turns.where(F.col("dataset") == dataset).select(
            F.lit(name).alias("table"), F.col("area").alias("Code_departement"), (F.col("year") - earlier).alias("annee"), "day",
            F.lit(0).cast("long").alias("copies"), F.lit(None).cast("string").alias("row")))
    both = parts[0]
    for part in parts[1:]:
        both = both.unionByName(part)
    held = F.array_sort(F.collect_list(F.when(F.col("row").isNotNull(), F.struct("row", "copies"))))
    ends = both.groupBy(*key).agg(F.sum("copies").alias("rows_after"), held.alias("held"))
    before = Window.partitionBy("table", "Code_departement", "annee").orderBy("day")
    compared = ends.withColumn("rows_before", F.lag("rows_after", 1, 0).over(before)).withColumn("held_before", F.lag("held").over(before))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    differs = F.when(F.col("held_before").isNull(), F.col("rows_after") > 0).otherwise(F.col("held") != F.col("held_before"))
    return compared.where(differs).select("day", "table", "Code_departement", "annee", "rows_before", "rows_after", change.alias("change"))
