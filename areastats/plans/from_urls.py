"""From the addresses of the sources to the silver tables, in one run.

All files are fetched onto shared storage first, each source into a folder of
its own, and then read by Spark from there: Parquet files, workbook lines as
JSON lines, API responses as whole files, and lookups as JSON arrays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.plans import silver
from areastats.sources.fetch import land_sources, source_folder
from areastats.sources.pages import scan_observation_files
from areastats.sources.tables import CRIME_RECORDS, ELECTION_RESULTS, PARTY_LOOKUP, SHEET_ROWS, STATUS_LOOKUP, scan_lookup

#: Sources that answer with pages of observations.
API_DATASETS = ("population_age", "living_standard", "activity_status")
GRID_LINE_SCHEMA = "sheet string, row_idx int, cells array<string>"


def read_landed(spark: SparkSession, run: str) -> silver.RawInputs:
    """The raw inputs among the files that one run of ``land_sources`` fetched."""
    lines = spark.read.schema(GRID_LINE_SCHEMA).json(source_folder(run, SHEET_ROWS), mode="FAILFAST")
    pages = [scan_observation_files(spark, source_folder(run, name), name, skip_invalid=False) for name in API_DATASETS]
    return silver.RawInputs(
        crime_records=spark.read.parquet(source_folder(run, CRIME_RECORDS)),
        election_results=spark.read.parquet(source_folder(run, ELECTION_RESULTS)),
        grid_rows=lines.select(F.col("_metadata.file_path").alias("file"), "sheet", "row_idx", "cells"),
        observations=reduce(DataFrame.unionByName, pages),
        party_lookup=scan_lookup(spark, source_folder(run, PARTY_LOOKUP), "nom string, famille_politique string"),
        status_lookup=scan_lookup(spark, source_folder(run, STATUS_LOOKUP), "EMPSTA_ENQ string, Statut_emploi string"))


def silver_from_source_urls(sources: DataFrame, root: str) -> DataFrame:
    """Fetch all ``sources`` and replace the silver tables under ``root`` by what they say.

    ``sources`` has the columns name, url and format. Names are those of the raw
    tables ``crime_records``, ``election_results``, ``sheet_rows``,
    ``party_lookup`` and ``status_lookup``, and of the API's datasets. A source
    may have many files. A file that can't be fetched or read fails the run before
    its table is replaced. Returns rows and totals for each table, area and year.
    """
    spark = sources.sparkSession
    run = land_sources(sources, f"{root}/landing")
    return silver.area_year_totals(silver.write_layer(spark, read_landed(spark, run), root))
