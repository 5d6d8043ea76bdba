"""Dictionary lookups: fold keys, keep the last entry, join many-to-one.

Lookups are small dimension tables, joined without a broadcast hint: Spark
broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution, re-checks
the actual size of the shuffled lookup at run time. A lookup larger than that
falls back to a shuffle join, so the join never depends on the lookup staying
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.functions.text import fold_text

def build_lookup(dim: DataFrame, key: str, values: list[str], order: str = "pos",
                 key_name: str = "key", fold: bool = True) -> DataFrame:
    """One row per (folded) key: the entry with the greatest ``order`` wins.

    Ties on ``order`` go to the greatest values, compared in code-point order.
    ``n_entries`` counts the entries sharing the key.
    """
    k = fold_text(F.col(key)) if fold else F.col(key)
    best = F.max(F.struct(F.col(order), *[F.col(v) for v in values])).alias("_best")
    return (dim.where(F.col(key).isNotNull())
            .groupBy(k.alias(key_name))
            .agg(best, F.count(F.lit(1)).cast("int").alias("n_entries"))
            .select(key_name, *[F.col(f"_best.{v}").alias(v) for v in values], "n_entries"))


def lookup_join(df: DataFrame, column: Column, lookup: DataFrame, key_name: str = "key") -> DataFrame:
    """Left join ``lookup`` on ``column == lookup.key``; unmatched rows keep nulls.

    ``lookup`` must be unique on ``key_name`` (as ``build_lookup`` makes it), so
    the row count of ``df`` is preserved.
    """
    return df.join(lookup, column == lookup[key_name], "left").drop(lookup[key_name])
