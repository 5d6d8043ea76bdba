"""Writing silver tables.

Silver tables are Parquet folders under one root. Writing a table puts the
rows in a fresh folder and then commits it by creating a new pointer file
(``_version-<n>``, highest wins), so readers never see a half-written table,
a rerun replaces the table without appending twice, and nothing written
earlier is deleted.

``write_layer`` builds all six tables from whatever the raw inputs were read
from. The flat observations are stored first, as three tables read them.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.plans import crime, elections, observations, unemployment
from areastats.streaming.tables import PointerFiles


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Replace silver table ``name`` under ``root`` with ``df``; return the data folder."""
    spark = df.sparkSession
    table = f"{root.rstrip('/')}/{name}"
    folder = f"data-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table}/{folder}")
    pointers = PointerFiles(spark, table, "_version-")
    existing = pointers.all()
    version = max([int(time.time() * 1000)] + [v + 1 for v in existing])
    pointers.create(version, [folder])
    return f"{table}/{folder}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of silver table ``name``."""
    table = f"{root.rstrip('/')}/{name}"
    versions = PointerFiles(spark, table, "_version-").all()
    if not versions:
        raise FileNotFoundError(f"no silver table {name} under {root}")
    return spark.read.parquet(f"{table}/{versions[max(versions)][0]}")


@dataclass
class RawInputs:
    """What the silver tables are made of."""

    crime_records: DataFrame
    election_results: DataFrame
    grid_rows: DataFrame
    observations: DataFrame
    party_lookup: DataFrame
    status_lookup: DataFrame


OBSERVATION_TABLE = "flat_observations"
TABLES = {
    "crime_by_area_year": lambda raw: crime.crime_by_area_year(raw.crime_records),
    "unemployment_by_area_year": lambda raw: unemployment.unemployment_by_area_year(raw.grid_rows),
    "population_by_age_band": lambda raw: observations.population_by_age_band(raw.observations),
    "income_by_area_year": lambda raw: observations.income_by_area_year(raw.observations),
    "candidates_by_area_round": lambda raw: elections.candidates_by_area_round(raw.election_results, raw.party_lookup),
    "activity_by_status_age": lambda raw: observations.activity_by_status_age(raw.observations, raw.status_lookup),
}


def write_layer(spark: SparkSession, raw: RawInputs, root: str) -> dict[str, DataFrame]:
    """Replace all silver tables under ``root`` and return them as stored; fails if one of them can't be built."""
    raw.observations = spark.read.parquet(write_table(raw.observations, root, OBSERVATION_TABLE))
    return {name: spark.read.parquet(write_table(build(raw), root, name)) for name, build in TABLES.items()}


def area_year_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and the sum of all figures of each table, area and year, to compare two builds of the layer."""
    parts = []
    for name, df in tables.items():
        numbers = [F.coalesce(F.col(f.name).cast("double"), F.lit(0.0)) for f in df.schema.fields
                   if f.name != "annee" and f.dataType.typeName() in ("long", "integer", "double")]
        # Spark ignores the case of names; the candidates table spells this one differently.
        parts.append(df.groupBy(F.col("Code_departement").alias("Code_departement"), "annee").agg(
            F.count("*").alias("row_count"), F.sum(sum(numbers, F.lit(0.0))).alias("control_total")).select(
            F.lit(name).alias("table"), "Code_departement", "annee", "row_count", "control_total"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
