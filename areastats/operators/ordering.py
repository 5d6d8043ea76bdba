"""Global ordering with an explicit position column.

A total order is assigned without moving all rows into one task: the rows are
range-partitioned and sorted by Spark, materialised once with ``checkpoint()``
so that both passes below see the same partitions, and each row's position is
its partition's offset (from per-partition counts, one small row per
partition) plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.functions.codes import area_sort_key
from areastats.session import shared_root

_LOW_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    spark = df.sparkSession
    shared_root(spark)
    sorted_df = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), _LOW_BITS)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    joined = sorted_df.join(F.broadcast(offsets), part == F.col("_part"))
    cols = [c for c in df.columns]
    return joined.select((F.col("_offset") + local + 1).alias(name), *cols)


def sort_by_keys(df: DataFrame, columns: list[str], name: str = "position") -> DataFrame:
    """Ascending sort on ``columns`` with nulls last, numbered from 1."""
    return with_position(df, [F.col(c).asc_nulls_last() for c in columns], name)


def sort_by_code(df: DataFrame, column: str, then: list[str], name: str = "position") -> DataFrame:
    """Departement-code order: numeric codes, then 2A and 2B, then others, then null."""
    order = [area_sort_key(column).asc_nulls_last(), F.col(column).asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in then]
    return with_position(df, order, name)
