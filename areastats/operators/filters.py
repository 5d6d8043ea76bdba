"""Row filters."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits among which ``likely_matches`` deals out keys.
SLOTS = 2**26


def filter_matches(df: DataFrame, column: str, pattern: str | list[str]) -> DataFrame:
    """Keep rows whose ``column`` contains a case-sensitive match; nulls are dropped.

    A list of literal alternatives becomes an OR of ``contains``, which Parquet
    scans evaluate as pushed filters; a regex pattern is applied with ``rlike``.
    """
    c = F.col(column)
    if isinstance(pattern, (list, tuple)):
        cond = F.lit(False)
        for literal in pattern:
            cond = cond | c.contains(literal)
        return df.where(cond)
    return df.where(c.rlike(pattern))


def literal_alternatives(pattern: str) -> list[str] | None:
    """The literal alternatives of a pattern like ``a|b``, or None when it uses other regex syntax."""
    parts = pattern.split("|")
    return parts if all(re.escape(p) == p for p in parts) else None


def likely_matches(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """The rows whose ``keys`` are among those of ``wanted``, and a few others whose hash falls on the same bit.

    Keeps most rows that an exact join or grouping would drop out of its
    shuffle. At most ``SLOTS`` bits are broadcast, however many keys are wanted.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(SLOTS))
    bit = F.expr("shiftleft(1L, cast(_slot % 64 as int))")
    bits = wanted.select(slot.alias("_slot")).groupBy(F.expr("_slot div 64").alias("_place")).agg(F.bit_or(bit).alias("_bits"))
    placed = rows.withColumn("_slot", slot).withColumn("_place", F.expr("_slot div 64"))
    return placed.join(F.broadcast(bits), "_place").where(F.col("_bits").bitwiseAND(bit) != 0).select(*rows.columns)
