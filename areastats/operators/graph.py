"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.session import shared_root


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex ``id`` with the smallest id of its component as ``component``.

    Alternates two steps on the edges until they point straight at the smallest
    vertex of each component: every vertex hands its larger neighbours, then its
    smaller ones, over to the smallest vertex it knows. The number of rounds
    grows with the logarithm of the graph, not with its longest path. Each round
    is written to the checkpoint folder, so lost executors cost one round.
    """
    shared_root(vertices.sparkSession)
    links = edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    links = links.where("high != low").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("vertex")).agg(F.least(F.min("low"), F.first("high")).alias("least"))
        larger = links.join(least, links["low"] == least["vertex"]).select("high", F.col("least").alias("low"))
        larger = larger.where("high != low").distinct()

        lowest = larger.groupBy(F.col("high").alias("vertex")).agg(F.min("low").alias("least"))
        handed = larger.join(lowest, larger["high"] == lowest["vertex"]).select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = handed.unionByName(lowest.select(F.col("vertex").alias("high"), F.col("least").alias("low")))
        links = links.where("high != low").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return vertices.select("id").distinct().join(links.withColumnRenamed("high", "id"), "id", "left").select(
        "id", F.coalesce("low", "id").alias("component"))
