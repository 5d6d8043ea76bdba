"""Reshaping: pivot without aggregation, and unpivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_unique(df: DataFrame, index: list[str], column: str, value: str,
                 categories: dict[str, str], what: str = "cell") -> DataFrame:
    """Long to wide on a fixed set of categories, failing on a duplicate cell.

    ``categories`` maps a category value to its output column. One row per
    ``index`` key present in ``df`` (whatever its category, so a key holding
    only other categories still gets a row with nulls). The guard is a filter, so it
    also fires when only keys are read or rows counted.
    """
    aggs = []
    for cat, out in categories.items():
        hit = F.col(column) == F.lit(cat)
        aggs.append(F.count_if(hit).alias(f"_n_{out}"))
        aggs.append(F.max(F.when(hit, F.col(value))).alias(f"_v_{out}"))
    grouped = df.groupBy(*index).agg(*aggs)
    key = F.to_json(F.struct(*[F.col(c) for c in index]))
    single = F.lit(True)
    for cat, out in categories.items():
        message = F.concat(F.lit(f"areastats: duplicate {what} {cat} for key "), key)
        single = F.when(F.col(f"_n_{out}") > 1, F.raise_error(message).cast("boolean")).otherwise(single)
    kind = df.schema[value].dataType
    return grouped.where(single).select(*index, *[F.col(f"_v_{out}").cast(kind).alias(out) for out in categories.values()])


def unpivot(df: DataFrame, ids: list[str], columns: dict[str, str], var_name: str, value_name: str) -> DataFrame:
    """Wide to long: one row per input row and entry of ``columns`` (column -> label)."""
    pairs = [F.struct(F.lit(label).alias(var_name), F.col(col).cast("double").alias(value_name))
             for col, label in columns.items()]
    return df.select(*ids, F.inline(F.array(*pairs)))
