"""Votes beside the social profile of the areas where they were cast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.functions.text import fold_text
from areastats.operators.lookup import lookup_join
from areastats.plans.elections import candidat, party_lookup_table, presidential_rows
from areastats.plans.observations import ACTIVITY_BANDS, ACTIVITY_STATUSES, income_rows
from areastats.sources.pages import geo_token

UNKNOWN_FAMILY = "inconnu"


def status_columns(activity: DataFrame) -> DataFrame:
    """One row per area and year of the activity counts by status code, with a column for each status and age band."""
    cells = [F.max(F.when(F.col("EMPSTA_ENQ") == status, F.col(column))).alias(f"statut_{status}_{column.rpartition('_')[2]}")
             for status in ACTIVITY_STATUSES for column in ACTIVITY_BANDS.values()]
    return activity.groupBy("Code_departement", "annee").agg(*cells)


def presidential_area_profiles(winners: DataFrame, parties: DataFrame, panel: DataFrame, activity: DataFrame) -> DataFrame:
    """The winner's family of each area and presidential round, beside the area's figures of the same year.

    Areas without figures stay, with nulls. ``activity`` has one row per area,
    year and status code.
    """
    families = party_lookup_table(parties).select("key", "famille_politique")
    named = lookup_join(winners.select("code_departement", "annee", "tour", "candidat_folded"), F.col("candidat_folded"), families)
    profiles = panel.join(status_columns(activity), ["Code_departement", "annee"], "full_outer")
    profiles = profiles.select(F.col("Code_departement").alias("_area"), F.col("annee").alias("_year"),
                               *[c for c in profiles.columns if c not in ("Code_departement", "annee")])
    at_home = (F.col("code_departement") == F.col("_area")) & (F.col("annee") == F.col("_year"))
    return named.join(profiles, at_home, "left").drop("_area", "_year")


def commune_incomes(obs: DataFrame) -> DataFrame:
    """Mean of the small-area median incomes of each commune: period, code_commune, income."""
    rows = income_rows(obs).where((geo_token(1) == "IRIS") & F.col("value").isNotNull())
    code = geo_token(2)
    return rows.groupBy(F.col("fields")["TIME_PERIOD"].alias("period"), F.substring(code, F.lit(1), F.length(code) - 4).alias("code_commune")).agg(
        F.avg("value").alias("income"))


def vote_share_by_income_decile(results: DataFrame, parties: DataFrame, obs: DataFrame) -> DataFrame:
    """Each family's votes and share in the communes of each income decile, by presidential year and round.

    Deciles rank the communes of a year that have both an income and votes;
    those of equal income share one. Votes are summed by commune and spelling
    before names are folded.
    """
    rows = presidential_rows(results.select("id_election", "code_commune", "nom", "prenom", "voix"))
    spelled = rows.groupBy("annee", "tour", "code_commune", "nom", "prenom").agg(F.sum("voix").alias("voix"))
    incomes = commune_incomes(obs)
    known = spelled.join(incomes, (spelled["code_commune"] == incomes["code_commune"])
                         & (F.col("annee").cast("string") == F.col("period"))).drop(incomes["code_commune"]).drop("period")
    communes = known.select("annee", "code_commune", "income").distinct()
    year = Window.partitionBy("annee")
    poorer = F.rank().over(year.orderBy("income")) - 1
    deciles = communes.withColumn("decile", (1 + F.floor(10 * poorer / F.count("*").over(year))).cast("int")).withColumn(
        "n_communes", F.count("*").over(Window.partitionBy("annee", "decile"))).drop("income")
    by_spelling = known.join(deciles, ["annee", "code_commune"]).groupBy("annee", "tour", "decile", "n_communes", "nom", "prenom").agg(
        F.sum("voix").alias("voix"))
    families = party_lookup_table(parties).select("key", "famille_politique")
    named = lookup_join(by_spelling, fold_text(candidat()), families)
    family = F.coalesce("famille_politique", F.lit(UNKNOWN_FAMILY)).alias("famille_politique")
    found = named.groupBy("annee", "tour", "decile", family, "n_communes").agg(F.coalesce(F.sum("voix"), F.lit(0)).alias("voix"))
    total = F.sum("voix").over(Window.partitionBy("annee", "tour", "decile"))
    return found.select("annee", "tour", "decile", "famille_politique", "voix",
                        F.when(total != 0, F.col("voix") / total).alias("share"), "n_communes")
