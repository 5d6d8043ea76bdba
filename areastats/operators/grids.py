"""Worksheet grids: header promotion, footer trimming and cell addressing.

A grid is all rows of one ``(file, sheet)``: ``row_idx`` numbers its lines and
``cells`` holds their texts. The header is line ``header_row``; data lines lie
after it and before the footer, whose length depends on the sheet. Grid facts (header, last
line, positions of the wanted columns) are computed once per grid by an
aggregation with map-side combining, then joined back to the data lines; the
per-grid table is small, so adaptive execution broadcasts it from its runtime
size and the data lines are never shuffled by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.codes import zero_pad
from areastats.functions.numbers import to_number

HEADER_ROW = 3
FOOTER_ROWS = 4
#: Sheets whose footer has another length.
SHEET_FOOTER_ROWS = {"Région": 2}
QUARTER_HEADER = r"^T([1-4])_([0-9]{4})\z"
RELEASE_IN_NAME = r"([0-9]{4})T([1-4])_[^_]*\z"


def grid_layout(rows: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """One row per grid: ``file, sheet, header, last_idx`` (header null if absent).

    The last line number is a hash aggregation over line numbers only; the
    header comes from the header lines alone (a pushed-down filter), so no
    line's cells travel through an aggregation.
    """
    last = rows.groupBy("file", "sheet").agg(F.max("row_idx").alias("last_idx"))
    headers = (rows.where(F.col("row_idx") == header_row).groupBy("file", "sheet")
               .agg(F.max("cells").alias("header")))
    return last.join(headers, ["file", "sheet"], "left").select("file", "sheet", "header", "last_idx")


def promote_header(rows: DataFrame, layout: DataFrame, header_row: int = HEADER_ROW) -> DataFrame:
    """Lines after the header of grids that have one, each carrying its grid's header."""
    lay = layout.where(F.col("header").isNotNull())
    return rows.join(lay, ["file", "sheet"]).where(F.col("row_idx") > header_row)


def trim_footer(lines: DataFrame, footer_rows: int = FOOTER_ROWS) -> DataFrame:
    """Drop each grid's last lines (needs the layout's ``last_idx``): those of its sheet's footer, else ``footer_rows``."""
    length = F.lit(footer_rows)
    for sheet, rows in SHEET_FOOTER_ROWS.items():
        length = F.when(F.col("sheet") == sheet, rows).otherwise(length)
    return lines.where(F.col("row_idx") <= F.col("last_idx") - length)


def data_lines(rows: DataFrame, layout: DataFrame, header_row: int = HEADER_ROW,
               footer_rows: int = FOOTER_ROWS) -> DataFrame:
    """Data lines of grids having a header, with the grid's layout columns attached."""
    return trim_footer(promote_header(rows, layout, header_row), footer_rows)


def sheet_data_cells(rows: DataFrame) -> DataFrame:
    """Every data cell with its column name: one row per data line and header position."""
    lines = data_lines(rows, grid_layout(rows))
    return lines.select(
        "file", "sheet", "row_idx",
        F.posexplode("header").alias("position", "column"), "cells",
    ).select("file", "sheet", "row_idx", F.col("position").cast("int").alias("position"), "column",
             F.get(F.col("cells"), F.col("position")).alias("value"))


def _quarter_columns(header):
    """Per grid: position, text, year and quarter of every ``T<q>_<yyyy>`` header cell."""
    idx = F.sequence(F.lit(0), F.size(header) - 1)
    cells = F.transform(idx, lambda i: F.struct(i.alias("pos"), F.get(header, i).alias("period")))
    quarters = F.filter(cells, lambda q: q["period"].rlike(QUARTER_HEADER))
    return F.transform(quarters, lambda q: F.struct(
        q["pos"].alias("pos"), q["period"].alias("period"),
        F.regexp_extract(q["period"], QUARTER_HEADER, 2).cast("int").alias("annee"),
        F.regexp_extract(q["period"], QUARTER_HEADER, 1).cast("int").alias("quarter")))


def quarterly_rates_long(rows: DataFrame, sheet: str = "Département", releases: bool = False) -> DataFrame:
    """Unpivot departement grids: one row per file, data line and quarter column.

    The Code cell is padded to two characters (never truncated); lines without
    a code are skipped; a cell that is not a plain decimal number gives a null
    rate but keeps its row. Everything read from a header or a file name is
    worked out once per grid; per line there is one generator producing
    ``period, annee, quarter, rate``. With ``releases`` the workbook release of
    each file is added and files without one are dropped.
    """
    sheet_rows = rows.where(F.col("sheet") == sheet)
    layout = grid_layout(sheet_rows).select(
        "file", "sheet", "header", "last_idx", (F.array_position("header", "Code") - 1).cast("int").alias("code_pos"),
        _quarter_columns(F.col("header")).alias("quarters"))
    extra = []
    if releases:
        layout = with_release(layout)
        extra = ["release_year", "release_quarter", "release"]
    lines = data_lines(sheet_rows, layout)
    code = F.get(F.col("cells"), F.col("code_pos"))
    values = F.transform("quarters", lambda q: F.struct(
        q["period"].alias("period"), q["annee"].alias("annee"), q["quarter"].alias("quarter"),
        to_number(F.get(F.col("cells"), q["pos"])).alias("rate")))
    return lines.where(code.isNotNull() & (code != "")).select(
        "file", zero_pad(code).alias("Code_departement"), F.inline(values), *extra)


def with_release(df: DataFrame) -> DataFrame:
    """Add the workbook release ``<yyyy>T<q>`` read from the file name; drop files without one."""
    year = F.regexp_extract("file", RELEASE_IN_NAME, 1)
    q = F.regexp_extract("file", RELEASE_IN_NAME, 2)
    return (df.where(F.col("file").rlike(RELEASE_IN_NAME))
            .withColumn("release_year", year.cast("int"))
            .withColumn("release_quarter", q.cast("int"))
            .withColumn("release", F.concat(year, F.lit("T"), q)))


# --- the same rules in SQL (DuckDB), for checking the jobs ---------------------------

GRID_LINES_SQL = """
layout AS (SELECT file, sheet, MAX(row_idx) AS last_idx, MAX(CASE WHEN row_idx = 3 THEN cells END) AS header
           FROM sheet_rows GROUP BY file, sheet),
lines AS (SELECT r.file, r.sheet, r.row_idx, r.cells, l.header FROM sheet_rows r JOIN layout l USING (file, sheet)
          WHERE l.header IS NOT NULL AND r.row_idx > 3 AND r.row_idx <= l.last_idx - CASE r.sheet WHEN 'Région' THEN 2 ELSE 4 END)
"""

SHEET_DATA_CELLS_SQL = f"""
WITH {GRID_LINES_SQL}
SELECT file, sheet, row_idx, CAST(p - 1 AS INTEGER) AS position, header[p] AS "column", cells[p] AS value
FROM (SELECT *, unnest(range(1, len(header) + 1)) AS p FROM lines)
"""

QUARTERLY_RATES_LONG_SQL = f"""
WITH {GRID_LINES_SQL},
coded AS (SELECT file, cells, header, cells[list_position(header, 'Code')] AS code FROM lines
          WHERE sheet = 'Département' AND list_position(header, 'Code') IS NOT NULL),
cells AS (SELECT file, code, header[p] AS period, cells[p] AS cell
          FROM (SELECT *, unnest(range(1, len(header) + 1)) AS p FROM coded WHERE code IS NOT NULL AND code <> '')
          WHERE regexp_full_match(header[p], 'T([1-4])_([0-9]{{4}})'))
SELECT file, lpad(code, CAST(greatest(2, length(code)) AS INTEGER), '0') AS Code_departement, period,
       CAST(regexp_extract(period, 'T([1-4])_([0-9]{{4}})', 2) AS INTEGER) AS annee,
       CAST(regexp_extract(period, 'T([1-4])_([0-9]{{4}})', 1) AS INTEGER) AS quarter,
       CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(cell AS DOUBLE) END
         AS rate
FROM cells
"""

# Rated cells of files that carry a release in their name.
RELEASED_RATES_SQL = f"""
q AS ({QUARTERLY_RATES_LONG_SQL}),
rated AS (SELECT *, CAST(regexp_extract(file, '([0-9]{{4}})T([1-4])_[^_]*$', 1) AS INTEGER) AS ry,
                 CAST(regexp_extract(file, '([0-9]{{4}})T([1-4])_[^_]*$', 2) AS INTEGER) AS rq,
                 regexp_extract(file, '([0-9]{{4}})T([1-4])_[^_]*$', 1) || 'T'
                   || regexp_extract(file, '([0-9]{{4}})T([1-4])_[^_]*$', 2) AS release
          FROM q WHERE rate IS NOT NULL AND regexp_matches(file, '([0-9]{{4}})T([1-4])_[^_]*$'))
"""
