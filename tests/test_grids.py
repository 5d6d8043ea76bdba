import pytest

from areastats.operators.grids import quarterly_rates_long, sheet_data_cells
from areastats.plans.unemployment import (latest_unemployment_by_area_quarter, unemployment_by_area_year,
                                          unemployment_revisions)

GRID_SCHEMA = "file string, sheet string, row_idx int, cells array<string>"


def grid(file, header, lines, sheet="Département", notes=3):
    rows = [["Titre"], ["Sous-titre"], [None]] + [header] + lines + [[None]] + [["Note"]] * notes
    return [(file, sheet, i, cells) for i, cells in enumerate(rows)]


def test_worked_example(spark):
    header = ["Code", "Libellé", "T1_2024", "T2_2024", "T3_2024", "T4_2024", "T1_2025"]
    lines = [["1", "Alpha", "6", "6", "7", "7", "8"], ["2A", "Beta", "5", None, "6", "7", None],
             ["971", "Gamma", "18", "18", "17", "17", "16"]]
    df = spark.createDataFrame(grid("x/f_2025T1_0.xls", header, lines), GRID_SCHEMA)
    got = sorted(tuple(r) for r in unemployment_by_area_year(df).collect())
    assert got == [("01", 2024, 6.5), ("01", 2025, 8.0), ("2A", 2024, 6.0), ("2A", 2025, None),
                   ("971", 2024, 17.5), ("971", 2025, 16.0)]


def test_two_grids_and_revisions(spark):
    a = grid("x/f_2024T4_1.xls", ["Code", "Libellé", "T3_2024", "T4_2024"], [["01", "A", "5", "6"], ["", "B", "1", "1"]])
    b = grid("x/f_2025T1_2.xls", ["Libellé", "Code", "T4_2024", "T1_2025"],
             [["A", "1", "6.5", "nd"], ["C", "02", "4", "4"], [None, None, None, None]])
    reg = grid("x/f_2025T1_2.xls", ["Code", "Libellé", "T4_2024"], [["84", "R", "9"], ["11", "S", "8"], ["24", "T", "7"]],
               sheet="Région", notes=1)
    df = spark.createDataFrame(a + b + reg, GRID_SCHEMA)
    annual = sorted(tuple(r) for r in unemployment_by_area_year(df).collect())
    assert annual == [("01", 2024, pytest.approx((5 + 6 + 6.5) / 3)), ("01", 2025, None),
                      ("02", 2024, 4.0), ("02", 2025, 4.0)]
    assert quarterly_rates_long(df).where("rate is null").count() == 1
    latest = {(r.Code_departement, r.period): (r.rate, r.release) for r in
              latest_unemployment_by_area_quarter(df).collect()}
    assert latest[("01", "T4_2024")] == (6.5, "2025T1")
    assert latest[("01", "T3_2024")] == (5.0, "2024T4")
    rev = [(r.Code_departement, r.period, r.revision, r.n_releases) for r in unemployment_revisions(df).collect()]
    assert rev == [("01", "T4_2024", 0.5, 2)]
    cells = sheet_data_cells(df)
    assert sorted(tuple(r) for r in cells.where("sheet = 'Région'").select("row_idx", "position", "column", "value").collect()) == [
        (4, 0, "Code", "84"), (4, 1, "Libellé", "R"), (4, 2, "T4_2024", "9"),
        (5, 0, "Code", "11"), (5, 1, "Libellé", "S"), (5, 2, "T4_2024", "8"),
        (6, 0, "Code", "24"), (6, 1, "Libellé", "T"), (6, 2, "T4_2024", "7")]
    assert cells.where("file = 'x/f_2025T1_2.xls' and sheet = 'Département'").count() == 3 * 4
