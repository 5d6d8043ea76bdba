"""areastats: harmonise public statistics into area x year tables with Spark.

The library ingests raw statistical sources (Parquet tables, decoded
spreadsheet grids, JSON API page logs), normalises area codes, periods and
accented names, and builds tidy silver tables keyed by departement and year.

Layout:

* ``areastats.functions`` - ``Column -> Column`` scalar helpers (text folding,
  token splitting, strict casts, code normalisation).
* ``areastats.operators`` - reusable ``DataFrame -> DataFrame`` steps
  (pivot without aggregation, lookups, ordering with positions, grids,
  validation, statistics, sketches).
* ``areastats.sources`` - readers: tables, API page logs, workbook grids,
  URL fetching, data dictionaries.
* ``areastats.plans`` - the dataset jobs and the analyses built on them.
* ``areastats.streaming`` - Structured Streaming versions of the ingest jobs.
* ``areastats.jobs`` - one ``(spark, folder)`` entry point per job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
