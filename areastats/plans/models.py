"""Learned views: political family of unlisted candidates, and area profiles.

Both reduce the large tables to one short feature vector per candidate or
departement with Spark aggregations first; the models (Spark ML logistic
regression and k-means) then train on those small tables.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.text import concat_strict, fold_text
from areastats.plans.elections import party_lookup_table
from areastats.session import shared_root


def _vocabulary_vectors(counts: DataFrame, key: str, token: str, weight: str) -> DataFrame:
    """Dense vectors of per-key weights over a token vocabulary, each vector summing to 1.

    ``counts`` holds one row per (key, token). The vocabulary (nuance codes and
    departements: a few hundred tokens) is indexed once; each key's row holds at
    most one entry per token, so the per-key lists are bounded.
    """
    indexer = StringIndexer(inputCol=token, outputCol="_idx", handleInvalid="keep").fit(counts)
    size = len(indexer.labels) + 1
    indexed = indexer.transform(counts)
    per_key = indexed.groupBy(key).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("_idx").cast("int"), F.col(weight).cast("double")))).alias("_m"),
        F.sum(weight).cast("double").alias("_total"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                        lambda i: F.coalesce(F.element_at("_m", i), F.lit(0.0)) / F.col("_total"))
    return per_key.select(key, dense.alias("_features"))


def candidate_features(results: DataFrame) -> DataFrame:
    """Per folded candidate: shares of its rows by nuance code and of its votes by departement."""
    shared_root(results.sparkSession)
    # One pass over the results: rows and votes per spelling, nuance and area;
    # names are folded on that much smaller table, which is read three times.
    spelled = (results.where(F.col("nom").isNotNull() & F.col("prenom").isNotNull())
               .groupBy("nom", "prenom", "nuance", "code_departement")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("voix").alias("voix")))
    rows = spelled.select(fold_text(concat_strict("nom", "prenom")).alias("candidat_folded"), "nuance",
                          "code_departement", "n", "voix").checkpoint(eager=True)
    nuances = (rows.groupBy("candidat_folded", F.coalesce("nuance", F.lit("?")).alias("token"))
               .agg(F.sum("n").alias("w")))
    geography = (rows.groupBy("candidat_folded", F.coalesce("code_departement", F.lit("?")).alias("token"))
                 .agg(F.coalesce(F.sum("voix"), F.lit(0)).alias("w")).where(F.col("w") > 0))
    a = _vocabulary_vectors(nuances, "candidat_folded", "token", "w").withColumnRenamed("_features", "_nuance")
    b = _vocabulary_vectors(geography, "candidat_folded", "token", "w").withColumnRenamed("_features", "_geo")
    n_rows = rows.groupBy("candidat_folded").agg(F.sum("n").alias("n_rows"))
    size_b = len(b.first()["_geo"]) if b.take(1) else 0
    joined = a.join(b, "candidat_folded", "left").join(n_rows, "candidat_folded")
    geo = F.coalesce("_geo", F.array_repeat(F.lit(0.0), size_b))
    return joined.select("candidat_folded", "n_rows", array_to_vector(F.concat("_nuance", geo)).alias("features"))


def predict_candidate_family(results: DataFrame, lookup: DataFrame, seed: int = 7) -> DataFrame:
    """Predict the family of candidates without one in the lookup.

    Candidates whose folded name has a family in the lookup train a
    multinomial logistic regression on their nuance and vote-geography
    profile; every other candidate gets the predicted family and its
    probability.
    """
    features = candidate_features(results).checkpoint(eager=True)
    labels = (party_lookup_table(lookup).where(F.col("famille_politique").isNotNull())
              .select(F.col("key").alias("candidat_folded"), "famille_politique"))
    labelled = features.join(labels, "candidat_folded")
    indexer = StringIndexer(inputCol="famille_politique", outputCol="label").fit(labelled)
    model = LogisticRegression(maxIter=50, regParam=0.05, family="multinomial").fit(indexer.transform(labelled))
    unknown = features.join(labels, "candidat_folded", "left_anti")
    scored = model.transform(unknown)
    classes = F.array(*[F.lit(c) for c in indexer.labels])
    return scored.select(
        "candidat_folded", "n_rows",
        F.element_at(classes, F.col("prediction").cast("int") + 1).alias("famille_politique_predite"),
        F.array_max(vector_to_array("probability")).alias("probability"))


PROFILE_COLUMNS = ["share_15_24", "share_25_54", "share_55_plus", "income_mean", "taux_chomage", "taux_crime"]


def area_profiles(panel: DataFrame) -> DataFrame:
    """One row per departement: mean age-band shares, income, unemployment and crime rate."""
    total = F.col("age_moyen_entre15et24") + F.col("age_moyen_entre25et54") + F.col("age_moyen_plus55")
    return panel.where(F.col("Code_departement").isNotNull()).groupBy("Code_departement").agg(
        F.avg(F.col("age_moyen_entre15et24") / total).alias("share_15_24"),
        F.avg(F.col("age_moyen_entre25et54") / total).alias("share_25_54"),
        F.avg(F.col("age_moyen_plus55") / total).alias("share_55_plus"),
        F.avg("income_mean").alias("income_mean"),
        F.avg("taux_chomage_taux_moyen").alias("taux_chomage"),
        F.avg("delinquance_taux_pour_mille").alias("taux_crime"))


def area_profile_clusters(panel: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """k-means groups of departements with a complete profile, on standardised features."""
    shared_root(panel.sparkSession)
    profiles = area_profiles(panel).dropna(subset=PROFILE_COLUMNS).checkpoint(eager=True)
    vec = profiles.withColumn("_raw", array_to_vector(F.array(*[F.col(c) for c in PROFILE_COLUMNS])))
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("Code_departement", F.col("cluster").cast("int").alias("cluster"),
                                          *PROFILE_COLUMNS)
