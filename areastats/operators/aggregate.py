"""Grouped sums and means with the silver tables' null and NaN rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.numbers import nan_to_null


def group_measures(df: DataFrame, keys: list[str], sums: dict[str, str], means: dict[str, str]) -> DataFrame:
    """Group on ``keys`` (rows with a null key dropped); sum and average measures.

    ``sums`` and ``means`` map input columns to output names. A sum skips nulls
    and is 0 when every value is null; a mean skips null and NaN and is null
    when nothing is left. Both aggregate map-side before the shuffle. An output
    column keeps the metadata of the column it is made of.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    aggs = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(out, metadata=df.schema[c].metadata) for c, out in sums.items()]
    aggs += [F.avg(nan_to_null(c)).alias(out, metadata=df.schema[c].metadata) for c, out in means.items()]
    return df.where(cond).groupBy(*keys).agg(*aggs)


def annual_mean(df: DataFrame, key: str, year: str, value: str, out: str) -> DataFrame:
    """Mean of the values of each key and year over whichever periods have one."""
    return df.groupBy(key, year).agg(F.avg(value).alias(out))
