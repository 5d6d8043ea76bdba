"""Election results per polling station: candidates, families, shares, quality.

The results table is the largest input and is skewed (one departement holds
about a tenth of the rows), so every job aggregates before it does anything
per name: votes are summed per (area, year, round, spelling) with map-side
partial aggregation, and only those distinct spellings are folded and looked
up. Folding a name is lower-casing plus accent removal (``fold_text``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.functions.text import concat_strict, fold_text
from areastats.operators.filters import filter_matches, likely_matches
from areastats.operators.lookup import build_lookup, lookup_join
from areastats.sources.tables import ELECTION_COLUMNS

PRESIDENTIAL_ID = r"([0-9]{4})_pres_t([12])"


def presidential_rows(results: DataFrame) -> DataFrame:
    """Presidential rows with ``annee`` (election year - 1) and ``tour`` ('t1'/'t2').

    Fails on a presidential id without a four-digit year, whichever columns are read.
    """
    ide = F.col("id_election")
    kept = filter_matches(results, "id_election", ["pres_t1", "pres_t2"])
    matched = ide.rlike(PRESIDENTIAL_ID)
    message = F.concat(F.lit("areastats: presidential election id without a year: "), ide)
    kept = kept.where(F.when(matched, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    year = F.regexp_extract(ide, PRESIDENTIAL_ID, 1).cast("int") - 1
    tour = F.concat(F.lit("t"), F.regexp_extract(ide, PRESIDENTIAL_ID, 2))
    return kept.select(*[F.col(c) for c in results.columns], year.alias("annee"), tour.alias("tour"))


def party_lookup_table(lookup: DataFrame) -> DataFrame:
    """Folded candidate name -> family; the greatest ``pos`` wins among alike names."""
    return build_lookup(lookup, "nom", ["nom", "famille_politique"])


def candidat(nom: str = "nom", prenom: str = "prenom") -> Column:
    return concat_strict(nom, prenom)


def candidates_by_area_round(results: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct presidential candidates per area, year - 1 and round, with their family."""
    pres = presidential_rows(results.select("id_election", "code_departement", "nom", "prenom"))
    distinct = pres.select("code_departement", "annee", "tour", "nom", "prenom").distinct()
    named = distinct.withColumn("candidat", candidat())
    table = party_lookup_table(lookup).select("key", "famille_politique")
    joined = lookup_join(named, fold_text(F.col("candidat")), table)
    return joined.select("code_departement", "annee", F.col("tour").alias("president_sortant_tour"),
                         F.col("candidat").alias("president_sortant_candidat"),
                         F.col("famille_politique").alias("president_sortant_famille_politique"))


def fold_candidate_names(results: DataFrame) -> DataFrame:
    """Every distinct (nom, prenom) with its folded form and row count."""
    pairs = results.groupBy("nom", "prenom").agg(F.count(F.lit(1)).alias("n_rows"))
    c = candidat()
    return pairs.select("nom", "prenom", c.alias("candidat"), fold_text(c).alias("folded"), "n_rows")


def election_duplicate_rows(results: DataFrame) -> DataFrame:
    """Rows occurring more than once (all columns equal, nulls equal) with their copies.

    Candidates are found on a 64-bit hash of the row first, which shuffles one
    hash and a count per row instead of the rows; only rows whose hash repeats,
    and few others, are then shuffled and grouped exactly on all columns.
    """
    cols = [F.col(c) for c in results.columns]
    hashed = results.withColumn("_h", F.xxhash64(*cols, *[c.isNull() for c in cols]))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    candidates = likely_matches(hashed, repeated, "_h").drop("_h")
    return (candidates.groupBy(*results.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def vote_totals_by_candidate(results: DataFrame) -> DataFrame:
    """National votes per election and candidate or list, with departements reached."""
    return (results.where(F.col("id_election").isNotNull())
            .groupBy("id_election", "nom", "prenom", "libelle_abrege_liste")
            .agg(F.coalesce(F.sum("voix"), F.lit(0)).cast("bigint").alias("voix"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("code_departement").alias("n_departements")))


def _presidential_spelling_votes(results: DataFrame) -> DataFrame:
    """Votes per (area, year, round, nom, prenom) of presidential rows with an area."""
    pres = presidential_rows(results.select("id_election", "code_departement", "nom", "prenom", "voix"))
    return (pres.where(F.col("code_departement").isNotNull())
            .groupBy("code_departement", "annee", "tour", "nom", "prenom")
            .agg(F.sum("voix").alias("voix")))


def vote_share_by_family(results: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each family's share of presidential votes per area, year - 1 and round."""
    spelled = _presidential_spelling_votes(results).withColumn("candidat", candidat())
    table = party_lookup_table(lookup).select("key", "famille_politique")
    fam = lookup_join(spelled, fold_text(F.col("candidat")), table)
    fam = fam.withColumn("famille_politique", F.coalesce("famille_politique", F.lit("inconnu")))
    per_family = (fam.groupBy("code_departement", "annee", "tour", "famille_politique")
                  .agg(F.sum("voix").alias("_v")))
    w = Window.partitionBy("code_departement", "annee", "tour")
    total = F.sum("_v").over(w)
    return per_family.select("code_departement", "annee", "tour", "famille_politique",
                             F.coalesce("_v", F.lit(0)).cast("bigint").alias("voix"),
                             F.when(total != 0, F.coalesce("_v", F.lit(0)) / total).alias("share"))


def vote_share_change_between_elections(shares: DataFrame) -> DataFrame:
    """Share movement of each family between consecutive presidential years of an area and round."""
    years = shares.select("code_departement", "tour", "annee").distinct()
    w = Window.partitionBy("code_departement", "tour").orderBy("annee")
    prev = years.select("code_departement", "tour", "annee", F.lag("annee").over(w).alias("prev_annee"))
    cur = shares.join(prev, ["code_departement", "tour", "annee"]).where(F.col("prev_annee").isNotNull())
    before = shares.select("code_departement", "tour", "famille_politique",
                           F.col("annee").alias("prev_annee"), F.col("share").alias("_prev_share"),
                           F.lit(True).alias("_present"))
    j = cur.join(before, ["code_departement", "tour", "famille_politique", "prev_annee"], "left")
    prev_share = F.when(F.col("_present"), F.col("_prev_share")).otherwise(F.lit(0.0))
    return j.select("code_departement", "tour", "famille_politique", "annee", "share", "prev_annee",
                    prev_share.alias("prev_share"), (F.col("share") - prev_share).alias("change"))


def winner_by_area_round(results: DataFrame) -> DataFrame:
    """Leading folded candidate per area, year - 1 and round, with the margin over the next."""
    spelled = _presidential_spelling_votes(results).where(F.col("nom").isNotNull() & F.col("prenom").isNotNull())
    folded = (spelled.withColumn("candidat_folded", fold_text(candidat()))
              .groupBy("code_departement", "annee", "tour", "candidat_folded")
              .agg(F.coalesce(F.sum("voix"), F.lit(0)).alias("voix")))
    w = Window.partitionBy("code_departement", "annee", "tour").orderBy(F.col("voix").desc(),
                                                                        F.col("candidat_folded").asc())
    ranked = folded.select("*", F.row_number().over(w).alias("_r")).where(F.col("_r") <= 2)
    agg = ranked.groupBy("code_departement", "annee", "tour").agg(
        F.max_by(F.struct("candidat_folded", "voix"), -F.col("_r")).alias("first"),
        F.max(F.when(F.col("_r") == 2, F.col("voix"))).alias("second"))
    return agg.select("code_departement", "annee", "tour", F.col("first.candidat_folded").alias("candidat_folded"),
                      F.col("first.voix").cast("bigint").alias("voix"),
                      (F.col("first.voix") - F.coalesce("second", F.lit(0))).cast("bigint").alias("margin"))


def commune_vote_totals(results: DataFrame) -> DataFrame:
    """Votes, polling stations and rows per commune and election."""
    return (results.where(F.col("id_election").isNotNull() & F.col("code_commune").isNotNull())
            .groupBy("id_election", "code_commune")
            .agg(F.max("code_departement").alias("code_departement"),
                 F.coalesce(F.sum("voix"), F.lit(0)).cast("bigint").alias("voix"),
                 F.countDistinct("code_bv").alias("n_bureaux"),
                 F.count(F.lit(1)).alias("n_rows")))


def polling_station_share_check(results: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Stations whose vote shares do not add up to 100 within ``tolerance``, or have gaps.

    Rows are hash-partitioned once on the station key; removing identical
    rows and the per-station aggregation then both reuse that partitioning.
    Shares are summed as decimals, so the total does not depend on the order
    rows are added in (a station at exactly 99.5 stays at 99.5).
    """
    station = ["id_election", "code_commune", "code_bv"]
    rows = results.where(F.col("id_election").isNotNull() & F.col("code_commune").isNotNull()
                         & F.col("code_bv").isNotNull())
    distinct = rows.repartition(*station).dropDuplicates()
    agg = distinct.groupBy(*station).agg(
        F.sum(F.col("ratio_voix_exprimes").cast("decimal(18,6)")).cast("double").alias("share_sum"),
        F.coalesce(F.sum("voix"), F.lit(0)).cast("bigint").alias("voix_sum"),
        F.count(F.lit(1)).alias("n_candidates"),
        F.max(F.col("ratio_voix_exprimes").isNull()).alias("has_null"))
    return agg.where((F.col("share_sum") < 100 - tolerance) | (F.col("share_sum") > 100 + tolerance)
                     | F.col("has_null"))


def candidate_family_coverage(results: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per presidential election, candidate spellings and rows that found a family."""
    pres = presidential_rows(results.select("id_election", "nom", "prenom"))
    per_spelling = pres.groupBy("id_election", candidat().alias("candidat")).agg(F.count(F.lit(1)).alias("_rows"))
    table = party_lookup_table(lookup).where(F.col("famille_politique").isNotNull()).select(
        "key", F.lit(True).alias("_matched"))
    j = lookup_join(per_spelling, fold_text(F.col("candidat")), table)
    matched = F.coalesce(F.col("_matched"), F.lit(False)) & F.col("candidat").isNotNull()
    return j.groupBy("id_election").agg(
        F.count("candidat").alias("n_spellings"),
        F.count_if(matched).alias("n_spellings_matched"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("_rows"))), F.lit(0)).cast("bigint").alias("n_rows_matched"))


def turnout_by_area_round(results: DataFrame) -> DataFrame:
    """Registered voters, cast votes and turnout per departement, year - 1 and presidential round.

    Results hold no registered or cast totals, but each row gives its votes
    and their percentage of registered and of cast votes, so a station's
    registered voters are ``voix * 100 / ratio_voix_inscrits`` and its cast
    votes ``voix * 100 / ratio_voix_exprimes``. A station's figures are the mean
    of those estimates over its rows with votes and positive ratios, rounded to
    whole voters; stations are then summed. Votes are aggregated per station
    before the per-area sums, so the skewed table is reduced map-side first.
    """
    pres = presidential_rows(results.select("id_election", "code_departement", "code_commune", "code_bv", "voix",
                                            "ratio_voix_inscrits", "ratio_voix_exprimes"))
    usable = pres.where(F.col("code_departement").isNotNull() & (F.col("voix") > 0)
                        & (F.col("ratio_voix_inscrits") > 0) & (F.col("ratio_voix_exprimes") > 0))
    stations = usable.groupBy("code_departement", "annee", "tour", "code_commune", "code_bv").agg(
        F.round(F.avg(F.col("voix") * 100.0 / F.col("ratio_voix_inscrits"))).cast("bigint").alias("inscrits"),
        F.round(F.avg(F.col("voix") * 100.0 / F.col("ratio_voix_exprimes"))).cast("bigint").alias("exprimes"))
    areas = stations.groupBy("code_departement", "annee", "tour").agg(
        F.count(F.lit(1)).alias("n_bureaux"), F.sum("inscrits").alias("inscrits"), F.sum("exprimes").alias("exprimes"))
    return areas.select("code_departement", "annee", "tour", "n_bureaux", "inscrits", "exprimes",
                        F.when(F.col("inscrits") > 0, F.col("exprimes") / F.col("inscrits")).alias("participation"))


def validate_election_results(results: DataFrame) -> DataFrame:
    """Every row with the first broken rule in ``reason`` (null when it passes)."""
    def out_of_range(c):
        return (F.col(c) < 0) | (F.col(c) > 100)

    reason = (F.when(F.col("id_election").isNull(), "null_id_election")
              .when(F.col("code_departement").isNull(), "null_code_departement")
              .when(F.col("voix") < 0, "negative_voix")
              .when(out_of_range("ratio_voix_inscrits") | out_of_range("ratio_voix_exprimes"), "ratio_out_of_range")
              .when(F.col("nom").isNull() & F.col("prenom").isNull() & F.col("nom_tete_liste").isNull(),
                    "no_candidate"))
    return results.withColumn("reason", reason)


def approx_bureaux_per_area(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct polling stations per election and departement."""
    rows = results.where(F.col("id_election").isNotNull() & F.col("code_departement").isNotNull()
                         & F.col("code_bv").isNotNull())
    return rows.groupBy("id_election", "code_departement").agg(
        F.approx_count_distinct(F.struct("code_commune", "code_bv"), rsd).cast("double").alias("n_bureaux_approx"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_top_communes_by_votes(results: DataFrame, share: float = 0.01) -> DataFrame:
    """Communes holding at least ``share`` of an election's votes.

    Per-commune sums are computed exactly by a partially aggregated
    group-by (one small row per election and commune after the shuffle),
    which meets the heavy-hitter error bounds with zero error.
    """
    rows = results.where(F.col("id_election").isNotNull() & F.col("code_commune").isNotNull()
                         & F.col("voix").isNotNull())
    per_commune = rows.groupBy("id_election", "code_commune").agg(F.sum("voix").alias("v"))
    totals = per_commune.groupBy("id_election").agg(F.sum("v").alias("t"))
    j = per_commune.join(totals, "id_election")
    return j.where(F.col("v") >= share * F.col("t")).select(
        "id_election", "code_commune", F.col("v").cast("double").alias("voix_approx"))


def candidate_name_clusters(results: DataFrame) -> DataFrame:
    """Connected components of folded names linked by Levenshtein distance <= 1.

    Links are found without comparing all pairs:

    * names equal after deleting the same position i differ only there
      (one substitution); each such group is linked as a star to its
      smallest name, which keeps its connectivity;
    * a name equal to another name with one character deleted is one
      insertion away; those pairs come from an equi-join of deletions on names.

    Chains of links may be of any length.
    """
    from areastats.operators.graph import connected_components

    names = (fold_candidate_names(results).where(F.col("folded").isNotNull())
             .select("folded").distinct())
    dels = names.select("folded", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("folded"), F.lit(1))),
        lambda i: F.concat(F.substring("folded", 1, i - 1), F.substring(F.col("folded"), i + 1, 1 << 30)))).alias(
        "pos", "deleted")).where(F.length("folded") > 0)
    groups = dels.groupBy("pos", "deleted").agg(F.min("folded").alias("hub"))
    subst = dels.join(groups, ["pos", "deleted"]).where(F.col("folded") != F.col("hub")).select(
        F.col("folded").alias("src"), F.col("hub").alias("dst"))
    inserted = dels.join(names.select(F.col("folded").alias("deleted")), "deleted").select(
        F.col("folded").alias("src"), F.col("deleted").alias("dst")).where(F.col("src") != F.col("dst"))
    edges = subst.unionByName(inserted)
    comps = connected_components(names.select(F.col("folded").alias("id")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(F.col("id").alias("folded"), F.col("component").alias("cluster"),
                                                  "cluster_size")


PRESIDENTIAL_ROWS_SQL = """
SELECT *, CAST(regexp_extract(id_election, '([0-9]{4})_pres_t([12])', 1) AS INTEGER) - 1 AS annee,
       't' || regexp_extract(id_election, '([0-9]{4})_pres_t([12])', 2) AS tour
FROM election_results
WHERE contains(id_election, 'pres_t1') OR contains(id_election, 'pres_t2')
"""

ELECTION_DUPLICATE_ROWS_SQL = f"""
SELECT {', '.join(ELECTION_COLUMNS)}, COUNT(*) AS copies
FROM election_results GROUP BY ALL HAVING COUNT(*) > 1
"""

DISTINCT_ELECTION_ROWS_SQL = "SELECT DISTINCT * FROM election_results"

VOTE_TOTALS_BY_CANDIDATE_SQL = """
SELECT id_election, nom, prenom, libelle_abrege_liste, CAST(COALESCE(SUM(voix), 0) AS BIGINT) AS voix,
       COUNT(*) AS n_rows, COUNT(DISTINCT code_departement) AS n_departements
FROM election_results WHERE id_election IS NOT NULL
GROUP BY id_election, nom, prenom, libelle_abrege_liste
"""

COMMUNE_VOTE_TOTALS_SQL = """
SELECT id_election, code_commune, MAX(code_departement) AS code_departement,
       CAST(COALESCE(SUM(voix), 0) AS BIGINT) AS voix, COUNT(DISTINCT code_bv) AS n_bureaux, COUNT(*) AS n_rows
FROM election_results WHERE id_election IS NOT NULL AND code_commune IS NOT NULL
GROUP BY id_election, code_commune
"""

POLLING_STATION_SHARE_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM election_results
           WHERE id_election IS NOT NULL AND code_commune IS NOT NULL AND code_bv IS NOT NULL),
a AS (SELECT id_election, code_commune, code_bv,
             CAST(SUM(CAST(ratio_voix_exprimes AS DECIMAL(18, 6))) AS DOUBLE) AS share_sum,
             CAST(COALESCE(SUM(voix), 0) AS BIGINT) AS voix_sum, COUNT(*) AS n_candidates,
             BOOL_OR(ratio_voix_exprimes IS NULL) AS has_null
      FROM d GROUP BY id_election, code_commune, code_bv)
SELECT * FROM a WHERE share_sum < 99.5 OR share_sum > 100.5 OR has_null
"""

VALIDATE_ELECTION_RESULTS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN id_election IS NULL THEN 'null_id_election'
                 WHEN code_departement IS NULL THEN 'null_code_departement'
                 WHEN voix < 0 THEN 'negative_voix'
                 WHEN ratio_voix_inscrits < 0 OR ratio_voix_inscrits > 100
                   OR ratio_voix_exprimes < 0 OR ratio_voix_exprimes > 100 THEN 'ratio_out_of_range'
                 WHEN nom IS NULL AND prenom IS NULL AND nom_tete_liste IS NULL THEN 'no_candidate' END AS reason
  FROM election_results) WHERE reason IS NOT NULL
"""

# Folding in SQL: lower-case, then strip accents.
_FOLD = "strip_accents(lower({}))"

PARTY_LOOKUP_SQL = f"""
SELECT key, nom, famille_politique, CAST(n_entries AS INTEGER) AS n_entries FROM (
  SELECT {_FOLD.format('nom')} AS key, nom, famille_politique,
         COUNT(*) OVER (PARTITION BY {_FOLD.format('nom')}) AS n_entries,
         ROW_NUMBER() OVER (PARTITION BY {_FOLD.format('nom')}
                            ORDER BY pos DESC, nom DESC, famille_politique DESC NULLS LAST) AS rn
  FROM party_lookup WHERE nom IS NOT NULL) WHERE rn = 1
"""

CANDIDATES_BY_AREA_ROUND_SQL = f"""
WITH p AS ({PRESIDENTIAL_ROWS_SQL}),
d AS (SELECT DISTINCT code_departement, annee, tour, nom, prenom FROM p),
l AS ({PARTY_LOOKUP_SQL})
SELECT d.code_departement, d.annee, d.tour AS president_sortant_tour,
       d.nom || ' ' || d.prenom AS president_sortant_candidat,
       l.famille_politique AS president_sortant_famille_politique
FROM d LEFT JOIN l ON {_FOLD.format("(d.nom || ' ' || d.prenom)")} = l.key
"""

FOLD_CANDIDATE_NAMES_SQL = f"""
SELECT nom, prenom, nom || ' ' || prenom AS candidat, {_FOLD.format("(nom || ' ' || prenom)")} AS folded,
       COUNT(*) AS n_rows
FROM election_results GROUP BY nom, prenom
"""

VOTE_SHARE_BY_FAMILY_SQL = f"""
WITH p AS ({PRESIDENTIAL_ROWS_SQL}),
l AS ({PARTY_LOOKUP_SQL}),
f AS (SELECT p.code_departement, p.annee, p.tour, COALESCE(l.famille_politique, 'inconnu') AS famille_politique,
             p.voix
      FROM p LEFT JOIN l ON {_FOLD.format("(p.nom || ' ' || p.prenom)")} = l.key
      WHERE p.code_departement IS NOT NULL),
g AS (SELECT code_departement, annee, tour, famille_politique, SUM(voix) AS v FROM f GROUP BY ALL)
SELECT code_departement, annee, tour, famille_politique, CAST(COALESCE(v, 0) AS BIGINT) AS voix,
       CASE WHEN SUM(v) OVER (PARTITION BY code_departement, annee, tour) <> 0
            THEN COALESCE(v, 0) / SUM(v) OVER (PARTITION BY code_departement, annee, tour) END AS share
FROM g
"""

WINNER_BY_AREA_ROUND_SQL = f"""
WITH p AS ({PRESIDENTIAL_ROWS_SQL}),
c AS (SELECT code_departement, annee, tour, {_FOLD.format("(nom || ' ' || prenom)")} AS candidat_folded,
             COALESCE(SUM(voix), 0) AS voix
      FROM p WHERE code_departement IS NOT NULL AND nom IS NOT NULL AND prenom IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY code_departement, annee, tour
                                   ORDER BY voix DESC, candidat_folded ASC) AS rn FROM c)
SELECT a.code_departement, a.annee, a.tour, a.candidat_folded, CAST(a.voix AS BIGINT) AS voix,
       CAST(a.voix - COALESCE(b.voix, 0) AS BIGINT) AS margin
FROM r a LEFT JOIN r b ON a.code_departement = b.code_departement AND a.annee = b.annee
     AND a.tour = b.tour AND b.rn = 2
WHERE a.rn = 1
"""

CANDIDATE_FAMILY_COVERAGE_SQL = f"""
WITH p AS ({PRESIDENTIAL_ROWS_SQL}),
l AS ({PARTY_LOOKUP_SQL}),
r AS (SELECT p.id_election, p.nom || ' ' || p.prenom AS candidat,
             (p.nom || ' ' || p.prenom) IS NOT NULL AND l.famille_politique IS NOT NULL AS matched
      FROM p LEFT JOIN l ON {_FOLD.format("(p.nom || ' ' || p.prenom)")} = l.key)
SELECT id_election, COUNT(DISTINCT candidat) AS n_spellings,
       COUNT(DISTINCT CASE WHEN matched THEN candidat END) AS n_spellings_matched,
       COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE matched) AS n_rows_matched
FROM r GROUP BY id_election
"""

VOTE_SHARE_CHANGE_BETWEEN_ELECTIONS_SQL = f"""
WITH s AS ({VOTE_SHARE_BY_FAMILY_SQL}),
y AS (SELECT code_departement, tour, annee,
             LAG(annee) OVER (PARTITION BY code_departement, tour ORDER BY annee) AS prev_annee
      FROM (SELECT DISTINCT code_departement, tour, annee FROM s))
SELECT s.code_departement, s.tour, s.famille_politique, s.annee, s.share, y.prev_annee,
       CASE WHEN b.famille_politique IS NOT NULL THEN b.share ELSE 0.0 END AS prev_share,
       s.share - CASE WHEN b.famille_politique IS NOT NULL THEN b.share ELSE 0.0 END AS change
FROM s JOIN y USING (code_departement, tour, annee)
LEFT JOIN s b ON b.code_departement = s.code_departement AND b.tour = s.tour
     AND b.famille_politique = s.famille_politique AND b.annee = y.prev_annee
WHERE y.prev_annee IS NOT NULL
"""

CANDIDATES_BY_AREA_ROUND_ORDERED_SQL = f"""
WITH c AS ({CANDIDATES_BY_AREA_ROUND_SQL})
SELECT ROW_NUMBER() OVER (ORDER BY code_departement ASC NULLS LAST, annee ASC NULLS LAST,
         president_sortant_tour ASC NULLS LAST, president_sortant_candidat ASC NULLS LAST,
         president_sortant_famille_politique ASC NULLS LAST) AS position, *
FROM c
"""

TURNOUT_BY_AREA_ROUND_SQL = f"""
WITH p AS ({PRESIDENTIAL_ROWS_SQL}),
s AS (SELECT code_departement, annee, tour, code_commune, code_bv,
             CAST(round(AVG(voix * 100.0 / ratio_voix_inscrits)) AS BIGINT) AS inscrits,
             CAST(round(AVG(voix * 100.0 / ratio_voix_exprimes)) AS BIGINT) AS exprimes
      FROM p WHERE code_departement IS NOT NULL AND voix > 0 AND ratio_voix_inscrits > 0 AND ratio_voix_exprimes > 0
      GROUP BY ALL),
a AS (SELECT code_departement, annee, tour, COUNT(*) AS n_bureaux, CAST(SUM(inscrits) AS BIGINT) AS inscrits,
             CAST(SUM(exprimes) AS BIGINT) AS exprimes FROM s GROUP BY ALL)
SELECT *, CASE WHEN inscrits > 0 THEN exprimes / inscrits END AS participation FROM a
"""
