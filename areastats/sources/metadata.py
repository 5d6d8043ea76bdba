"""Data dictionaries carried as Spark column metadata.

A dictionary maps a column key to ``{nom, type, description}``. Attached with
``withMetadata`` it travels with the column through projections, joins, grouped
measures and Parquet files. So entries are attached to the raw records, and the
silver crime table documents itself under its own column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dictionary type -> the Spark types a column of that type may be stored as.
TYPE_FITS = {"string": {"string"}, "int": {"int", "bigint"}, "year": {"int", "bigint"}, "float": {"double", "float"}}


#: What an entry says of a column.
ENTRY = ("nom", "type", "description")


def document_columns(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach to each column its entry of a ``column_key, nom, type, description`` table.

    Keys match column names exactly; when one repeats, its greatest entry
    counts. Only entries of these columns are collected. Missing texts are left out.
    """
    rows = (dictionary.where(F.col("column_key").isin(df.columns)).groupBy("column_key")
            .agg(F.max(F.struct(*ENTRY)).alias("e")).collect())
    return attach_metadata(df, {r["column_key"]: {k: v for k, v in r["e"].asDict().items() if v is not None} for r in rows})


def documented_columns(df: DataFrame) -> list[tuple]:
    """Each column's name and the ``nom, type, description`` it carries (None where it has none)."""
    return [(f.name, *(f.metadata.get(k) for k in ENTRY)) for f in df.schema.fields]


def attach_metadata(df: DataFrame, entries: dict) -> DataFrame:
    """Attach each entry as metadata of the column named by its key; values untouched."""
    out = df
    for column, entry in entries.items():
        if column in df.columns:
            out = out.withMetadata(column, {**df.schema[column].metadata, **entry})
    return out


def crime_dictionary_check(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per column of ``records``: its dictionary entry, stored type and whether they fit."""
    spark = records.sparkSession
    schema_rows = [(f.name, f.dataType.simpleString(), i) for i, f in enumerate(records.schema.fields)]
    cols = spark.createDataFrame(schema_rows, "column string, spark_type string, _i int")
    # Only entries of these columns are left, one for each at most, so they can be broadcast.
    documented = dictionary.join(F.broadcast(cols.select(F.col("column").alias("column_key"))), "column_key", "left_semi")
    entries = (documented.groupBy("column_key")
               .agg(F.max(F.struct("nom", "type", "description")).alias("e"))
               .select("column_key", "e.*"))
    j = cols.join(F.broadcast(entries), cols["column"] == entries["column_key"], "left")
    fits = F.lit(False)
    for t, spark_types in TYPE_FITS.items():
        fits = fits | ((F.col("type") == t) & F.col("spark_type").isin(sorted(spark_types)))
    return j.select("column", "nom", "type", "description", "spark_type",
                    F.coalesce(fits, F.lit(False)).alias("type_ok")).orderBy("_i")


# The same check in SQL (DuckDB), for checking it: column types from the catalog, not the values.
CRIME_DICTIONARY_CHECK_SQL = """
WITH cols AS (
  SELECT column_name AS "column", ordinal_position AS i,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' ELSE lower(data_type) END AS spark_type
  FROM information_schema.columns WHERE table_name = 'crime_records'),
d AS (SELECT column_key, max({'nom': nom, 'type': type, 'description': description}) AS e
      FROM crime_dictionary GROUP BY column_key)
SELECT "column", e.nom AS nom, e.type AS type, e.description AS description, spark_type,
       COALESCE((e.type = 'string' AND spark_type = 'string')
                OR (e.type IN ('int', 'year') AND spark_type IN ('int', 'bigint'))
                OR (e.type = 'float' AND spark_type IN ('double', 'float')), false) AS type_ok
FROM cols LEFT JOIN d ON cols."column" = d.column_key
"""
