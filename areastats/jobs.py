"""Entry points: one function per job, taking a session and the raw-table folder.

Every function reads the raw tables it needs from ``folder`` (one Parquet
dataset per table, see ``areastats.sources.tables``) and returns the job's
result as a lazy DataFrame; nothing is collected. Jobs that persist their
result (silver tables, streams) write under the session's
shared folder (``areastats.session.shared_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators import grids
from areastats.operators.ordering import sort_by_code, sort_by_keys
from areastats.plans import crime as crime_plans
from areastats.plans import elections as election_plans
from areastats.plans import observations as obs_plans
from areastats.plans import panel as panel_plans
from areastats.plans import unemployment as unemployment_plans
from areastats.plans import profiles, refresh, silver, transfers, vote_shares
from areastats.session import run_folder
from areastats.sources import metadata, pages
from areastats.sources.tables import (CRIME_DICTIONARY, CRIME_RECORDS, ELECTION_RESULTS, PARTY_LOOKUP,
                                      STATUS_LOOKUP, read_grid_rows, read_page_log, read_table)


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return pages.observations(read_page_log(spark, folder))


# --- the six silver jobs ---------------------------------------------------

def crime_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    """Silver crime table: counts summed and rates averaged per departement and year."""
    return crime_plans.crime_by_area_year(read_table(spark, folder, CRIME_RECORDS))


def unemployment_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    """Silver unemployment table: annual mean of the quarterly rates in every workbook grid."""
    return unemployment_plans.unemployment_by_area_year(read_grid_rows(spark, folder))


def population_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Silver age table: three age-band counts per departement and census year."""
    return obs_plans.population_by_age_band(_obs(spark, folder))


def income_by_area_year(spark: SparkSession, folder: str) -> DataFrame:
    """Silver income table: the median standard of living of each departement observation."""
    return obs_plans.income_by_area_year(_obs(spark, folder))


def candidates_by_area_round(spark: SparkSession, folder: str) -> DataFrame:
    """Silver candidates table: distinct presidential candidates per area, year - 1 and round, with family."""
    return election_plans.candidates_by_area_round(read_table(spark, folder, ELECTION_RESULTS),
                                                   read_table(spark, folder, PARTY_LOOKUP))


def activity_by_status_age(spark: SparkSession, folder: str) -> DataFrame:
    """Silver activity table: population by employment status in three age bands, year - 1, with label."""
    return obs_plans.activity_by_status_age(_obs(spark, folder), read_table(spark, folder, STATUS_LOOKUP))


def silver_root(spark: SparkSession) -> str:
    """The folder holding the silver tables under the session's shared folder."""
    from areastats.session import shared_root

    return f"{shared_root(spark)}/silver"


def _write_silver_layer(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    records = metadata.document_columns(read_table(spark, folder, CRIME_RECORDS), read_table(spark, folder, CRIME_DICTIONARY))
    return silver.write_layer(spark, silver.RawInputs(
        records, read_table(spark, folder, ELECTION_RESULTS), read_grid_rows(spark, folder), _obs(spark, folder),
        read_table(spark, folder, PARTY_LOOKUP), read_table(spark, folder, STATUS_LOOKUP)), root)


def build_silver_layer(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Build the six silver tables from the raw tables and replace the stored ones.

    Returns one row per table with the number of rows written. A failing job
    raises, so the run returns nothing. The crime table carries its data
    dictionary as column metadata.
    """
    tables = _write_silver_layer(spark, folder, root or silver_root(spark))
    return spark.createDataFrame([(name, df.count()) for name, df in tables.items()], "table string, row_count bigint")


def silver_table_metadata(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The dictionary entry that each column of the stored silver tables carries, after building them."""
    root = root or silver_root(spark)
    names = _write_silver_layer(spark, folder, root)
    rows = [(name, *entry) for name in names for entry in metadata.documented_columns(silver.read_table(spark, root, name))]
    return spark.createDataFrame(rows, "table string, column string, nom string, type string, description string")


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace the stored table ``name`` beside the silver tables by ``df`` and return it as stored."""
    return spark.read.parquet(silver.write_table(df, silver_root(spark), name))


def _split(spark: SparkSession, name: str, checked: DataFrame) -> DataFrame:
    """Store rows without a ``reason`` as ``clean_<name>`` and the others as ``quarantined_<name>``; return the latter."""
    _stored(spark, f"clean_{name}", checked.where("reason is null").drop("reason"))
    return _stored(spark, f"quarantined_{name}", checked.where("reason is not null"))


def silver_daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the silver tables of the statistics API up to date and log what each day's fetches changed in them.

    Replaces the tables and their log ``silver_changes``, so running it again on
    the same pages leaves both as they are. Nothing is replaced if a table can't
    be built for the end of one of the days.
    """
    statuses = read_table(spark, folder, STATUS_LOOKUP)
    dated = _stored(spark, "dated_observations", refresh.dated_observations(read_page_log(spark, folder)))
    changes = _stored(spark, "silver_changes", refresh.daily_changes(dated, statuses))
    for name, table in refresh.silver_tables(dated.where("until is null"), statuses).items():
        _stored(spark, name, table)
    return changes


# --- API pages ---------------------------------------------------------------

def latest_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The current (latest valid) fetch of every API page, without its body."""
    return _stored(spark, "current_pages", pages.latest_api_pages(read_page_log(spark, folder)))


def quarantine_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetch that failed or cannot be parsed, with the reason."""
    return _stored(spark, "quarantined_fetches", pages.quarantine_api_pages(read_page_log(spark, folder)))


def flatten_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per observation of the current pages: merged fields and numeric value."""
    return _stored(spark, silver.OBSERVATION_TABLE, _obs(spark, folder))


def observation_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every field name used per dataset, with how many observations carry it."""
    return pages.observation_columns(_obs(spark, folder))


def observation_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset, counts of absent, null, textual and unparsable values and of overrides."""
    return pages.observation_quality_report(pages.current_pages(read_page_log(spark, folder)))


def observations_as_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The flat observations with one column per field name seen."""
    return pages.observations_as_columns(_obs(spark, folder))


# Slice requested by the activity-status source: both sexes, all education
# levels, the five employment statuses, departement level.
ACTIVITY_SLICE = {"SEX": ["_T"], "EDUC": ["_T"], "EMPSTA_ENQ": ["1", "31", "33", "35", "36"]}


def slice_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The activity-status observations the source API slice requests (departement level)."""
    return pages.slice_observations(_obs(spark, folder), "activity_status", "DEP", ACTIVITY_SLICE)


def page_revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose value changed between a page's first and latest valid fetch."""
    from areastats.sources.revisions import page_revision_changes as changes

    return changes(read_page_log(spark, folder))


def pivot_age_bands_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Five age-band counts per geography and year, at every geographic level."""
    return obs_plans.pivot_age_bands_all_levels(_obs(spark, folder))


def age_band_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each age band's share of the population aged 15 and over per departement and year."""
    return obs_plans.age_band_shares(_obs(spark, folder))


def employment_rate_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Share of people in employment per departement, year - 1 and age band."""
    return obs_plans.employment_rate_by_area(_obs(spark, folder))


def iris_department_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Small-area population sums against departement figures per band and year."""
    return obs_plans.iris_department_reconciliation(_obs(spark, folder))


def income_interdecile_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Ninth over first decile of standard of living per geography and period."""
    return obs_plans.income_interdecile_ratio(_obs(spark, folder))


def approx_income_quantiles_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of small-area median incomes."""
    return obs_plans.approx_income_quantiles_by_department(_obs(spark, folder))


def approx_distinct_geo_by_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct geographies per dataset and level."""
    obs = _obs(spark, folder).where(F.col("fields")["GEO"].isNotNull())
    return obs.groupBy("dataset", pages.geo_token(1).alias("level")).agg(
        F.approx_count_distinct(F.col("fields")["GEO"], 0.01).cast("double").alias("n_geo_approx"),
        F.count(F.lit(1)).alias("n_observations"))


def income_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Departements ranked by income within each year, relative to the year's median."""
    from areastats.plans.income import income_rank_by_year as rank

    return rank(income_by_area_year(spark, folder))


def income_by_area_year_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The income table in departement-code order with an explicit position."""
    return sort_by_code(income_by_area_year(spark, folder), "Code_departement", ["annee", "revenu_moyen"])


def activity_long_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """The activity table with one row per age band."""
    return obs_plans.activity_long_by_band(activity_by_status_age(spark, folder))


def rake_iris_to_department(spark: SparkSession, folder: str) -> DataFrame:
    """Small-area age counts fitted to the departement figures by proportional fitting."""
    from areastats.plans.income import rake_iris_to_department as rake

    return rake(_obs(spark, folder))


# --- workbook grids -----------------------------------------------------------

def sheet_data_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every data cell of every workbook grid with its column name."""
    return grids.sheet_data_cells(read_grid_rows(spark, folder))


def quarterly_rates_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per workbook, area and quarter with the parsed rate."""
    return grids.quarterly_rates_long(read_grid_rows(spark, folder))


def latest_unemployment_by_area_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """The rate of the most recent workbook release per area and quarter."""
    return _stored(spark, "current_rates", unemployment_plans.latest_unemployment_by_area_quarter(read_grid_rows(spark, folder)))


def unemployment_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """First and latest release rate per area and quarter, and the revision between them."""
    return unemployment_plans.unemployment_revisions(read_grid_rows(spark, folder))


def unemployment_rolling_four_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing four-quarter mean rate per area from the latest releases."""
    return unemployment_plans.unemployment_rolling_four_quarters(latest_unemployment_by_area_quarter(spark, folder))


def unemployment_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Linear trend of each departement's annual rate and next year's forecast."""
    return unemployment_plans.unemployment_trend_forecast(unemployment_by_area_year(spark, folder))


# --- crime --------------------------------------------------------------------

def _crime(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CRIME_RECORDS)


def crime_rollup_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Crime counts per year by departement, region and nation (grouping sets)."""
    return crime_plans.crime_rollup_by_region(_crime(spark, folder))


def crime_by_indicator_year(spark: SparkSession, folder: str) -> DataFrame:
    """National crime counts and rate per indicator, counting unit and year."""
    return crime_plans.crime_by_indicator_year(_crime(spark, folder))


def crime_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each departement-year's crime total and rate against its previous year."""
    return crime_plans.crime_year_over_year(crime_by_area_year(spark, folder))


def crime_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Departement-years more than two standard deviations from the departement's mean rate."""
    return crime_plans.crime_rate_outliers(crime_by_area_year(spark, folder))


def top_areas_by_crime_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The ten departements with the highest mean crime rate per year."""
    return crime_plans.top_areas_by_crime_rate(crime_by_area_year(spark, folder))


def crime_rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of crime rates per year."""
    return crime_plans.crime_rate_percentiles(_crime(spark, folder))


def estimate_suppressed_crime_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Known and estimated offences per departement, year, indicator and counting unit."""
    return crime_plans.estimate_suppressed_counts(_crime(spark, folder))


def validate_crime_records(spark: SparkSession, folder: str) -> DataFrame:
    """Crime records that break a basic rule, with the first rule broken; the others are stored as the clean table."""
    return _split(spark, "crime_records", crime_plans.validate_crime_records(_crime(spark, folder)))


def crime_dictionary_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each crime column's dictionary entry and whether its stored type fits."""
    return metadata.crime_dictionary_check(_crime(spark, folder), read_table(spark, folder, CRIME_DICTIONARY))


# --- elections ----------------------------------------------------------------

def _results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ELECTION_RESULTS)


def _parties(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PARTY_LOOKUP)


def build_party_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate-to-family lookup keyed by folded name, the last entry winning."""
    return election_plans.party_lookup_table(_parties(spark, folder))


def fold_candidate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct candidate spelling with its folded form and row count."""
    return election_plans.fold_candidate_names(_results(spark, folder))


def presidential_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Presidential result rows with election year - 1 and round."""
    return election_plans.presidential_rows(_results(spark, folder))


def election_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows that occur more than once, with their number of copies."""
    return _stored(spark, "repeated_election_rows", election_plans.election_duplicate_rows(_results(spark, folder)))


def vote_totals_by_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """National votes per election and candidate or list, with departements reached."""
    return election_plans.vote_totals_by_candidate(_results(spark, folder))


def vote_share_by_family(spark: SparkSession, folder: str) -> DataFrame:
    """Each family's share of presidential votes per area, year - 1 and round."""
    return election_plans.vote_share_by_family(_results(spark, folder), _parties(spark, folder))


def winner_by_area_round(spark: SparkSession, folder: str) -> DataFrame:
    """The leading presidential candidate per area and round, with the margin."""
    return election_plans.winner_by_area_round(_results(spark, folder))


def commune_vote_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Votes, polling stations and rows per commune and election."""
    return election_plans.commune_vote_totals(_results(spark, folder))


def polling_station_share_check(spark: SparkSession, folder: str) -> DataFrame:
    """Polling stations whose vote shares do not add up to 100, or have gaps."""
    return _stored(spark, "flagged_polling_stations", election_plans.polling_station_share_check(_results(spark, folder)))


def candidate_family_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per presidential election, spellings and rows that found a family."""
    return election_plans.candidate_family_coverage(_results(spark, folder), _parties(spark, folder))


def vote_share_change_between_elections(spark: SparkSession, folder: str) -> DataFrame:
    """Family vote-share change between consecutive presidential elections."""
    return election_plans.vote_share_change_between_elections(vote_share_by_family(spark, folder))


def turnout_by_area_round(spark: SparkSession, folder: str) -> DataFrame:
    """Registered voters, cast votes and turnout per area and presidential round."""
    return election_plans.turnout_by_area_round(_results(spark, folder))


def vote_transfer_between_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated split of each first-round choice's voters over the second-round choices, per presidential year."""
    return transfers.vote_transfer_between_rounds(_results(spark, folder))


def validate_election_results(spark: SparkSession, folder: str) -> DataFrame:
    """Result rows that break a basic rule, with the first rule broken; the others are stored as the clean table."""
    return _split(spark, "election_results", election_plans.validate_election_results(_results(spark, folder)))


def approx_bureaux_per_area(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct polling stations per election and departement."""
    return election_plans.approx_bureaux_per_area(_results(spark, folder))


def approx_top_communes_by_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Communes holding at least one percent of an election's votes."""
    return election_plans.approx_top_communes_by_votes(_results(spark, folder))


def candidate_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate spellings grouped by chains of one-edit differences."""
    return election_plans.candidate_name_clusters(_results(spark, folder))


def candidates_by_area_round_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """The candidates table sorted by area, year, round and name with a position."""
    return sort_by_keys(candidates_by_area_round(spark, folder),
                        ["code_departement", "annee", "president_sortant_tour", "president_sortant_candidat",
                         "president_sortant_famille_politique"])


# --- cross-dataset ------------------------------------------------------------

def area_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Crime, unemployment, age bands and income side by side per departement and year."""
    # Both page-derived inputs come from one flat-observation plan of the page log.
    obs = _obs(spark, folder)
    return _stored(spark, "area_year_panel", panel_plans.area_year_panel(
        crime_by_area_year(spark, folder), unemployment_by_area_year(spark, folder),
        obs_plans.population_by_age_band(obs), obs_plans.income_by_area_year(obs)))


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Years covered by each silver table per departement."""
    obs = _obs(spark, folder)
    return panel_plans.panel_coverage({
        "crime_by_area_year": crime_by_area_year(spark, folder),
        "unemployment_by_area_year": unemployment_by_area_year(spark, folder),
        "population_by_age_band": obs_plans.population_by_age_band(obs),
        "income_by_area_year": obs_plans.income_by_area_year(obs),
        "candidates_by_area_round": candidates_by_area_round(spark, folder),
        "activity_by_status_age": obs_plans.activity_by_status_age(obs, read_table(spark, folder, STATUS_LOOKUP)),
    })


def area_code_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw area code per source with its normalised form and validity."""
    rows = read_grid_rows(spark, folder).where(F.col("sheet") == "Département")
    layout = grids.grid_layout(rows).select("file", "sheet", "header", "last_idx",
                                            (F.array_position("header", "Code") - 1).cast("int").alias("code_pos"))
    codes = grids.data_lines(rows, layout).select(F.get(F.col("cells"), F.col("code_pos")).alias("code"))
    return panel_plans.area_code_conformance(_crime(spark, folder), _results(spark, folder), codes,
                                             _obs(spark, folder))


def crime_vs_unemployment_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, correlation and slope of crime rate on unemployment rate."""
    return panel_plans.crime_vs_unemployment_correlation(crime_by_area_year(spark, folder),
                                                         unemployment_by_area_year(spark, folder))


def unemployment_regression(spark: SparkSession, folder: str) -> DataFrame:
    """One linear model of unemployment on crime rate and income."""
    return panel_plans.unemployment_regression(area_year_panel(spark, folder))


def presidential_area_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The winner's family per area and presidential round, beside the area's social profile; stored as a table."""
    obs = _stored(spark, silver.OBSERVATION_TABLE, _obs(spark, folder))
    panel = panel_plans.area_year_panel(crime_by_area_year(spark, folder), unemployment_by_area_year(spark, folder),
                                        obs_plans.population_by_age_band(obs), obs_plans.income_by_area_year(obs))
    return _stored(spark, "presidential_area_profiles", profiles.presidential_area_profiles(
        winner_by_area_round(spark, folder), _parties(spark, folder), panel, obs_plans.activity_by_status_code(obs)))


def predict_family_vote_share(spark: SparkSession, folder: str) -> DataFrame:
    """Vote shares per area, round and family, beside those predicted from the area's profile by a model of the other areas."""
    return vote_shares.predict_family_vote_share(vote_share_by_family(spark, folder), presidential_area_profiles(spark, folder))


def vote_share_by_income_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Presidential votes of each family in poor and in rich communes."""
    return profiles.vote_share_by_income_decile(_results(spark, folder), _parties(spark, folder), _obs(spark, folder))


# --- streams --------------------------------------------------------------------
# Each runs its streaming job over everything in ``folder`` (resuming from its
# checkpoint when started again on the same output) and returns the result
# table. A fresh output folder under the shared root is used per call.

def _stream_run(spark: SparkSession, folder: str, name: str, start) -> str:
    from areastats.streaming.jobs import run_to_end

    out = run_folder(spark, f"streams/{name}")
    run_to_end(start(spark, folder, out, f"{out}/_checkpoint"))
    return out


def stream_crime_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """The silver crime table kept up to date from crime records read as a stream."""
    from areastats.streaming import jobs as sj

    return sj.crime_table(spark, _stream_run(spark, folder, "crime", sj.stream_crime_aggregate)).read()


def stream_election_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Election result rows streamed into a clean table without exact repeats."""
    from areastats.streaming import jobs as sj

    return sj.read_election_clean(spark, _stream_run(spark, folder, "elections", sj.stream_election_dedup))


def stream_fetch_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches and body characters per hour, dataset and status, as a stream."""
    from areastats.streaming import jobs as sj

    out = _stream_run(spark, folder, "hourly", sj.stream_fetch_counts_hourly)
    return sj._versioned(spark, out, "fetch_counts_hourly", sj.HOURLY_SCHEMA).read()


def stream_sliding_observation_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Valid pages and observations per dataset in sliding six-hour windows."""
    from areastats.streaming import jobs as sj

    out = _stream_run(spark, folder, "sliding", sj.stream_sliding_observation_volume)
    return sj._versioned(spark, out, "sliding_observation_volume", sj.SLIDING_SCHEMA).read()


def stream_fetch_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl sessions per dataset, split by gaps of more than thirty minutes."""
    from areastats.streaming import jobs as sj

    out = _stream_run(spark, folder, "sessions", sj.stream_fetch_sessions)
    return sj._versioned(spark, out, "fetch_sessions", sj.SESSION_SCHEMA).read()


def stream_fetch_retry_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Time from each failed fetch to the next valid fetch of its url within a day."""
    from areastats.streaming import jobs as sj

    out = _stream_run(spark, folder, "retry", sj.stream_fetch_retry_latency)
    return sj._versioned(spark, out, "fetch_retry_latency", sj.LATENCY_SCHEMA).read()


def stream_api_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Current pages and their flat observations kept up to date from the fetch stream."""
    from areastats.streaming import jobs as sj

    out = _stream_run(spark, folder, "pages", sj.stream_api_page_ingest)
    return sj._versioned(spark, out, "observations", sj.OBS_SCHEMA).read()


def stream_sheet_release_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest rate per area and quarter kept up to date as workbook lines arrive."""
    from areastats.streaming import jobs as sj

    out = _stream_run(spark, folder, "sheets", sj.stream_sheet_release_ingest)
    return sj._versioned(spark, out, "current_rates", sj.RATES_SCHEMA).read()


# --- sources ----------------------------------------------------------------------

def fetch_source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every manifest url into a fresh landing folder under the shared root."""
    from areastats.sources.fetch import fetch_urls
    from areastats.sources.tables import SOURCE_MANIFEST

    return fetch_urls(read_table(spark, folder, SOURCE_MANIFEST), run_folder(spark, "landing"), timeout=30.0)


# --- models ------------------------------------------------------------------------

def predict_candidate_family(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted political family of candidates missing from the lookup."""
    from areastats.plans.models import predict_candidate_family as predict

    return predict(_results(spark, folder), _parties(spark, folder))


def area_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means groups of departements with similar profiles."""
    from areastats.plans.models import area_profile_clusters as clusters

    return clusters(area_year_panel(spark, folder))
