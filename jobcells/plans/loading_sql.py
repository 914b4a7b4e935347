"""Reference SQL (DuckDB dialect) for the loading jobs; used by the tests only."""

from jobcells.plans.estimates_sql import RELEASE_JOBS_SQL

INGEST_ESTABLISHMENT_QUARTERS_SQL = "SELECT * FROM establishment_quarters"

INGEST_LEGACY_ESTABLISHMENTS_SQL = "SELECT * FROM legacy_establishments"

INGEST_FARM_CENSUS_SQL = "SELECT * FROM farm_census"

INGEST_NONEMPLOYER_VINTAGES_SQL = """
SELECT DISTINCT vintage, state, county, industry_code, nestab, nrcptot, nestab_f, nrcptot_f
FROM nonemployer_counts WHERE vintage >= 2000"""

INGEST_INDICATOR_RELEASES_SQL = """
SELECT source, series_id, date, realtime_start, realtime_end, value FROM indicator_observations"""

UPSERT_QUARTER_CORRECTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY UI_ACCT_NUM, RUN, "YEAR", Quarter ORDER BY received_at DESC) AS rn
  FROM establishment_quarters) WHERE rn = 1"""

PUBLISH_RELEASE_VINTAGE_SQL = f"""
SELECT 2024 AS vintage, 'v1' AS version, r.* FROM ({RELEASE_JOBS_SQL}) r"""
