"""Jobs that keep a table: what is stored, also after a second run."""

from collections import Counter

import pytest

from areastats import jobs
from areastats.plans import silver

TABLES = {
    "current_pages": jobs.latest_api_pages,
    "quarantined_fetches": jobs.quarantine_api_pages,
    silver.OBSERVATION_TABLE: jobs.flatten_observations,
    "repeated_election_rows": jobs.election_duplicate_rows,
    "flagged_polling_stations": jobs.polling_station_share_check,
    "current_rates": jobs.latest_unemployment_by_area_quarter,
    "area_year_panel": jobs.area_year_panel,
}


@pytest.mark.parametrize("name", TABLES)
def test_a_second_run_replaces_the_table(spark, sf0001, name):
    first = Counter(map(str, TABLES[name](spark, sf0001).collect()))
    TABLES[name](spark, sf0001)
    stored = silver.read_table(spark, jobs.silver_root(spark), name)
    assert Counter(map(str, stored.collect())) == first


@pytest.mark.parametrize("name, job", [("election_results", jobs.validate_election_results), ("crime_records", jobs.validate_crime_records)])
def test_every_row_is_either_clean_or_quarantined(spark, odd, name, job):
    failing = job(spark, odd)
    job(spark, odd)
    clean, quarantined = (silver.read_table(spark, jobs.silver_root(spark), f"{kind}_{name}") for kind in ("clean", "quarantined"))
    raw = spark.read.parquet(f"{odd}/{name}.parquet").select(clean.columns)
    both = clean.unionByName(quarantined.drop("reason"))
    assert quarantined.count() == failing.count() > 0
    assert Counter(map(str, both.collect())) == Counter(map(str, raw.collect()))
