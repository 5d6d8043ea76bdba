"""Vote shares of political families, predicted from the social profile of areas whose votes the model has not seen."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from areastats.session import ship_package

KEY = ["code_departement", "annee", "tour"]
#: Columns of the area profiles that tell about votes rather than about the area.
ABOUT_VOTES = ["candidat_folded", "famille_politique"]
#: Ridge penalties to choose from, per row learned from; the last leaves the mean alone.
PENALTIES = (0.01, 0.1, 1.0, 10.0, np.inf)


def _fit_and_predict(known: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Ridge regression of each column of ``values`` on ``known``, applied to the one row ``asked``.

    Each column gets the penalty under which the rows predict one another best.
    """
    middle, spread = known.mean(axis=0), known.std(axis=0)
    spread[spread < 1e-9] = np.inf
    x, mean = (known - middle) / spread, values.mean(axis=0)
    left, sizes, right = np.linalg.svd(x, full_matrices=False)
    turned, place = left.T @ (values - mean), right @ ((asked - middle) / spread)
    least, best = np.full(values.shape[1], np.inf), mean
    for penalty in PENALTIES:
        kept = sizes**2 / (sizes**2 + penalty * len(x))
        # What a row's own value adds to its fit is taken out again, which gives the error without that row.
        own = 1 / len(x) + (left**2 * kept).sum(axis=1)
        errors = np.abs((values - mean - left @ (kept[:, None] * turned)) / np.maximum(1 - own, 1e-9)[:, None]).mean(axis=0)
        slopes = sizes / (sizes**2 + penalty * len(x))
        found = mean + (place * slopes) @ turned
        # Ties go to the later, simpler fit.
        best, least = np.where(errors <= least, found, best), np.minimum(errors, least)
    return best


def predict_round(rows: pd.DataFrame) -> pd.DataFrame:
    """Predictions for the areas of one presidential round, each learned from all other areas.

    ``rows`` has a row per area and family, with the share and the area's figures.
    """
    shares = rows.pivot(index="code_departement", columns="famille_politique", values="share").fillna(0.0)
    figures = rows.drop(columns=["annee", "tour", "famille_politique", "share"]).drop_duplicates("code_departement")
    figures = np.log1p(figures.set_index("code_departement").loc[shares.index].astype(float).clip(lower=0))
    # An area without a figure is taken for an average one.
    figures = figures.fillna(figures.mean()).fillna(0.0).to_numpy()
    values, found = shares.to_numpy(), np.full(shares.shape, np.nan)
    for i in range(len(shares)) if len(shares) > 1 else ():
        others = np.arange(len(shares)) != i
        found[i] = _fit_and_predict(figures[others], values[others], figures[i]).clip(0, 1)
    predicted = pd.DataFrame(found, shares.index, shares.columns).stack().rename("predicted").reset_index()
    rows = rows[["code_departement", "annee", "tour", "famille_politique", "share"]].dropna(subset=["share"])
    return rows.merge(predicted, "left", ["code_departement", "famille_politique"])


def predict_family_vote_share(shares: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every known vote share beside the one predicted from the area's profile, without any votes of that area.

    ``shares`` has one row per area, year, round and family; ``profiles`` one per
    area, year and round. Areas with an incomplete or missing profile are
    predicted too; the prediction is null where a round has only one area.
    """
    figures = profiles.drop(*ABOUT_VOTES)
    rows = shares.select(*KEY, "famille_politique", "share").join(figures, KEY, "left")
    ship_package(shares.sparkSession)
    # A round has as many rows as areas times families, however many votes were cast.
    return rows.groupBy("annee", "tour").applyInPandas(
        predict_round, "code_departement string, annee int, tour string, famille_politique string, share double, predicted double")
