"""How voters moved between the two rounds of a presidential election, estimated from all polling stations.

Ballots are secret, but stations differ: where a first-round candidate was
strong, the second-round choices of that candidate's voters weigh more. The
shares that explain the stations' second round best, by least squares, are the
estimate. It needs only sums of products over the stations, so Spark reduces
any number of them to one small matrix per year, which is then solved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.functions.text import fold_text
from areastats.plans.elections import candidat, presidential_rows
from areastats.session import ship_package

#: The choice of those registered who voted for nobody.
NOBODY = "aucun"


def station_choices(results: DataFrame) -> DataFrame:
    """One row per year and polling station: its ``choices``, each with its percentage of those registered (``shares``).

    A choice is the round followed by the candidate's folded name. Copies of a
    row count once. Stations with rows in one round only, or with a missing name
    or percentage, are left out.
    """
    rows = presidential_rows(results.select("id_election", "id_brut_miom", "no_panneau", "code_commune", "code_bv", "nom", "prenom",
                                            "ratio_voix_inscrits"))
    name = F.trim(F.regexp_replace(fold_text(candidat()), r"(?U)\s+", " "))
    row = F.struct("tour", "id_brut_miom", "no_panneau", name.alias("name"), F.col("ratio_voix_inscrits").alias("share"))
    # A station has one row per candidate and round, so its rows fit in one array.
    stations = rows.groupBy("annee", "code_commune", "code_bv").agg(F.collect_set(row).alias("rows"))
    complete = F.forall("rows", lambda r: r["name"].isNotNull() & r["share"].isNotNull() & ~F.isnan(r["share"]))
    both = F.array_contains("rows.tour", "t1") & F.array_contains("rows.tour", "t2")

    def nobody(tour: str) -> Column:
        return F.aggregate("rows", F.lit(100.0), lambda left, r: left - F.when(r["tour"] == tour, r["share"]).otherwise(0.0))

    return stations.where(complete & both).select(
        "annee",
        F.concat(F.transform("rows", lambda r: F.concat(r["tour"], r["name"])), F.array(F.lit("t1" + NOBODY), F.lit("t2" + NOBODY))
                 ).alias("choices"),
        F.concat("rows.share", F.array(nobody("t1"), nobody("t2"))).alias("shares"))


def choice_products(stations: DataFrame) -> DataFrame:
    """Per year and pair of choices (``a``, ``b``), the ``total`` over all stations of their shares' product.

    The pair of two empty names holds the number of stations.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            years = batch.column("annee").to_numpy()
            for year in np.unique(years):
                part = batch.filter(pa.array(years == year))
                choices = part.column("choices")
                coded = choices.flatten().dictionary_encode()
                names = coded.dictionary.to_pylist()
                table = np.zeros((len(part), len(names)))
                owners = np.repeat(np.arange(len(part)), choices.value_lengths().to_numpy())
                np.add.at(table, (owners, coded.indices.to_numpy()), part.column("shares").flatten().to_numpy())
                yield pa.RecordBatch.from_pydict({
                    "annee": pa.array(np.full(len(names)**2 + 1, year), pa.int32()),
                    "a": [a for a in names for _ in names] + [""], "b": names * len(names) + [""],
                    "total": np.append((table.T @ table).ravel(), len(part))})

    ship_package(stations.sparkSession)
    return stations.mapInArrow(run, "annee int, a string, b string, total double").groupBy("annee", "a", "b").agg(
        F.sum("total").alias("total"))


def _nearest_shares(rows: np.ndarray) -> np.ndarray:
    """The nearest rows of numbers from 0 on that add up to 1."""
    ordered = -np.sort(-rows, axis=1)
    over = (ordered.cumsum(axis=1) - 1) / np.arange(1, rows.shape[1] + 1)
    last = (ordered > over).sum(axis=1) - 1
    return np.maximum(rows - over[np.arange(len(rows)), last][:, None], 0)


def _solve_free(xx: np.ndarray, xy: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The best shares when those that are 0 now stay 0."""
    rows, columns = np.nonzero(shares > 1e-7)
    unit = max(xx.diagonal().mean(), 1e-300)
    sums = (np.arange(len(xx))[:, None] == rows).astype(float)
    system = np.block([[xx[np.ix_(rows, rows)] * (columns[:, None] == columns) / unit, sums.T], [sums, np.zeros((len(xx), len(xx)))]])
    found = np.linalg.lstsq(system, np.append(xy[rows, columns] / unit, np.ones(len(xx))), rcond=None)[0]
    solved = np.zeros(shares.shape)
    solved[rows, columns] = found[:len(rows)]
    return _nearest_shares(solved)


def best_shares(xx: np.ndarray, xy: np.ndarray, yy: float, tolerance: float = 1e-7, most_steps: int = 200_000) -> np.ndarray:
    """Shares B, from 0 on and 1 in total by row, that minimise the squared error of Y = X B.

    Takes the products X'X, X'Y and the sum of squares of Y. Accelerated
    projected gradient steps find which shares are 0, and the others are then
    solved for. The result's error exceeds the least one by at most
    ``tolerance``, relative or absolute, whichever is more; fails if that is not reached.
    """
    weight = np.where(xx.diagonal() > 0, xx.diagonal(), 1.0)
    pace = 1 / (weight * np.linalg.eigvalsh(xx / np.sqrt(np.outer(weight, weight)))[-1].clip(1e-300))[:, None]
    shares = ahead = np.full(xy.shape, 1 / xy.shape[1])
    speed = 1.0
    for step in range(1, most_steps + 1):
        moved = _nearest_shares(ahead - pace * (xx @ ahead - xy))
        if ((ahead - moved) * (moved - shares) / pace).sum() > 0:
            speed = 1.0
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, shares, speed = moved + (speed - 1) / faster * (moved - shares), moved, faster
        if step % 200 == 0:
            for found in (_solve_free(xx, xy, shares), shares):
                slope = 2 * (xx @ found - xy)
                error = yy + (found * (slope / 2 - xy)).sum()
                # No shares are better by more than the slope allows on the way to them.
                if (slope * found).sum() - slope.min(axis=1).sum() <= tolerance * max(error, 1.0):
                    return found
    raise ValueError(f"areastats: no vote transfers within {tolerance} of the best after {most_steps} steps")


def vote_transfer_between_rounds(results: DataFrame) -> DataFrame:
    """Per year - 1 and pair of first- and second-round choices, the share of the first's voters who made the second.

    ``aucun`` stands for those who voted for nobody. Pairs with a share of 0 are
    included; a year without complete stations has no rows.
    """
    def solve(products: pd.DataFrame) -> pd.DataFrame:
        table = products.pivot(index="a", columns="b", values="total").fillna(0.0)
        first, second = ([c for c in table.index if c.startswith(tour)] for tour in ("t1", "t2"))
        shares = best_shares(table.loc[first, first].to_numpy(), table.loc[first, second].to_numpy(),
                             float(np.trace(table.loc[second, second].to_numpy())))
        return pd.DataFrame({
            "annee": products["annee"].iloc[0], "candidat_t1": [a[2:] for a in first for _ in second],
            "candidat_t2": [b[2:] for b in second] * len(first), "share": shares.ravel(), "n_stations": int(table.loc["", ""])})

    return choice_products(station_choices(results)).groupBy("annee").applyInPandas(
        solve, "annee int, candidat_t1 string, candidat_t2 string, share double, n_stations long")
