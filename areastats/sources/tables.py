"""Reading the raw tables of a source folder.

Each raw table is one Parquet dataset named ``<folder>/<name>.parquet``. The
reader declares nothing: Parquet carries the schema, and Spark prunes columns
and pushes filters into the scan for whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ELECTION_RESULTS = "election_results"
CRIME_RECORDS = "crime_records"
API_PAGES = "api_pages"
SHEET_ROWS = "sheet_rows"
PARTY_LOOKUP = "party_lookup"
STATUS_LOOKUP = "status_lookup"
CRIME_DICTIONARY = "crime_dictionary"
SOURCE_MANIFEST = "source_manifest"

ELECTION_COLUMNS = [
    "id_election", "code_departement", "nom", "prenom", "id_brut_miom", "code_commune", "code_bv",
    "nuance", "sexe", "no_panneau", "voix", "ratio_voix_inscrits", "ratio_voix_exprimes",
    "libelle_abrege_liste", "libelle_etendu_liste", "nom_tete_liste", "binome", "liste",
]

CRIME_COLUMNS = [
    "Code_departement", "Code_region", "annee", "indicateur", "unite_de_compte", "nombre",
    "taux_pour_mille", "insee_pop", "insee_pop_millesime", "insee_log", "insee_log_millesime",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_page_log(spark: SparkSession, folder: str) -> DataFrame:
    """The API page log."""
    return read_table(spark, folder, API_PAGES)


def read_grid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded workbook lines."""
    return read_table(spark, folder, SHEET_ROWS)


def scan_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A UTF-8 JSON array of records as a dimension table, with ``pos`` giving entry order.

    ``schema`` is the record schema (``"nom string, famille_politique string"``).
    The file is one JSON document, read whole by one task; lookups are small.
    """
    from pyspark.sql import functions as F

    text = spark.read.text(path, wholetext=True)
    records = F.from_json("value", f"array<struct<{_struct_fields(schema)}>>")
    return text.select(F.posexplode(records).alias("pos", "r")).select(F.col("pos").cast("bigint"), "r.*")


def _struct_fields(schema: str) -> str:
    return ", ".join(f"{name.strip()}: {kind.strip()}" for name, kind in
                     (part.strip().split(" ", 1) for part in schema.split(",")))
