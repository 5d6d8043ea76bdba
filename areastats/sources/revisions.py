"""Observations whose value changed between the first and latest valid fetch of a page."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.sources.pages import NO_TIME, fetch_times, fetches_at, flatten_observations


def page_revision_changes(pages: DataFrame) -> DataFrame:
    """Per url fetched validly at two or more times, observations whose value changed."""
    known = F.nullif("time", F.lit(NO_TIME))
    ends = fetch_times(pages).groupBy("url").agg(
        F.min("time").alias("first"), F.min_by("n_observations", "time").alias("n_first"),
        F.max("time").alias("latest"), F.max_by("n_observations", "time").alias("n_latest"),
        F.min(known).alias("_from"), F.max(known).alias("_to")).where("_from < _to")

    def observations_at(end: str, best: Callable[..., Column]) -> DataFrame:
        chosen = ends.select("url", F.col(end).alias("time"), F.col(f"n_{end}").alias("n_observations"))
        return flatten_observations(fetches_at(pages, chosen, best), ("fetched_at",))

    first = observations_at("first", F.min_by).select(
        "url", "obs_index", F.col("value").alias("old_value"), F.col("fetched_at").alias("first_fetched_at"))
    latest = observations_at("latest", F.max_by).select(
        "url", "obs_index", "fields", F.col("value").alias("new_value"), F.col("fetched_at").alias("latest_fetched_at"))
    changed = latest.join(first.hint("shuffle_hash"), ["url", "obs_index"]).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.select("url", "obs_index", "fields", "old_value", "new_value", "first_fetched_at", "latest_fetched_at")
