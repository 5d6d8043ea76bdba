"""Decoding spreadsheet workbooks into numbered grid lines.

Spark reads the workbook files as binary rows (``binaryFile``); each file is
decoded by one task with a pluggable decoder (bytes -> {sheet: rows of cells})
and emitted as ``file, sheet, row_idx, cells`` with every cell as text: empty
cells are null and integral numbers are written without a decimal point
(``1``, not ``1.0``). Blank lines keep their number, so line positions match
the sheet. A workbook cannot be split, so parallelism comes from many files.

The default decoder is ``pandas.read_excel``, which needs an Excel engine
(``openpyxl`` or ``xlrd``) on the executors.
"""

from __future__ import annotations

import io
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

GRID_SCHEMA = "file string, sheet string, row_idx int, cells array<string>"


def excel_decoder(content: bytes) -> dict[str, list[list]]:
    sheets = pd.read_excel(io.BytesIO(content), sheet_name=None, header=None, dtype=object)
    return {name: frame.values.tolist() for name, frame in sheets.items()}


def cell_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer():
            return str(int(value))
    text = str(value)
    return text if text != "" else None


def decode_workbooks(spark: SparkSession, path: str, decoder=excel_decoder, sheets: list[str] | None = None,
                     glob: str | None = None) -> DataFrame:
    """Grid lines of every workbook under ``path`` (optionally only ``sheets``)."""
    from areastats.session import ship_package

    ship_package(spark)
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.option("recursiveFileLookup", "true").load(path).select("path", "content")
    wanted = set(sheets) if sheets else None

    def decode(batches):
        for pdf in batches:
            out = []
            for file, content in zip(pdf["path"], pdf["content"]):
                for sheet, lines in decoder(bytes(content)).items():
                    if wanted is not None and sheet not in wanted:
                        continue
                    for i, line in enumerate(lines):
                        out.append((file, sheet, i, [cell_text(c) for c in line]))
            yield pd.DataFrame(out, columns=["file", "sheet", "row_idx", "cells"])

    return files.mapInPandas(decode, GRID_SCHEMA)
