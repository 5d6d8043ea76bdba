import unicodedata

import pytest
from pyspark.sql import functions as F

from areastats.functions import (area_sort_key, cast_strict_int, concat_strict, extract_groups, fold_text,
                                 split_token, to_number, zero_pad)


def python_fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s.lower()) if unicodedata.category(c) != "Mn")


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_fold_examples(spark):
    values = ["ÉLÈVE Noël", "é", "Œuvre Ø ß", None, "  Zoé-Marie ", "한국어", "ṩ", "Ǆ"]
    got = one_col(spark, values, fold_text)
    assert got[:5] == ["eleve noel", "e", "œuvre ø ß", None, "  zoe-marie "]
    assert got[5:] == [python_fold(v) for v in values[5:]]


def test_fold_agrees_with_unicodedata_and_is_idempotent(spark):
    # Every Latin-1 and Latin Extended letter, in upper and lower case.
    text = [chr(c) for c in range(0xC0, 0x250)] + ["Ḁḁ Ẁẁ Ỳỳ", "ΆΈΉ", "Ёё Йй"]
    got = one_col(spark, text, fold_text)
    assert got == [python_fold(t) for t in text]
    again = one_col(spark, got, fold_text)
    assert again == got


def test_split_token(spark):
    df = spark.createDataFrame([("2025-DEP-2A",), ("DEP-05",), (None,)], "g string")
    rows = df.select(split_token("g", "-", 2), split_token("g", "-", -1), split_token("g", "-", 1)).collect()
    assert [tuple(r) for r in rows] == [("2A", "2A", "DEP"), (None, "05", "05"), (None, None, None)]


def test_zero_pad(spark):
    assert one_col(spark, ["1", "2A", "971", None, ""], zero_pad) == ["01", "2A", "971", None, "00"]


def test_to_number(spark):
    values = ["1.5", "1e3", "1,5", "2F", "NaN", "", "-2", "12 340", None, "+3.25E-1"]
    assert one_col(spark, values, to_number) == [1.5, 1000.0, None, None, None, None, -2.0, None, None, 0.325]


def test_cast_strict_int(spark):
    assert one_col(spark, ["2021", "-3"], cast_strict_int) == [2021, -3]
    for bad in ["2A", None, "2021.0"]:
        with pytest.raises(Exception, match="not an integer"):
            one_col(spark, [bad], cast_strict_int)


def test_concat_and_extract(spark):
    df = spark.createDataFrame([("A", None), ("A", "B")], "a string, b string")
    assert [r[0] for r in df.select(concat_strict("a", "b")).collect()] == [None, "A B"]
    ids = spark.createDataFrame([("2022_pres_t1",), ("2022_legi_t1",)], "i string")
    y, t = extract_groups("i", r"([0-9]{4})_pres_(t[12])", [1, 2])
    assert [tuple(r) for r in ids.select(y, t).collect()] == [("2022", "t1"), (None, None)]


def test_area_sort_key_orders_codes(spark):
    codes = ["ZZ", "2B", "971", "21", "2A", "19", "01", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    ordered = [r[0] for r in df.orderBy(area_sort_key("c").asc_nulls_last(), F.col("c").asc_nulls_last()).collect()]
    assert ordered == ["01", "19", "21", "971", "2A", "2B", "ZZ", None]
