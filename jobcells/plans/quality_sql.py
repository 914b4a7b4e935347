"""Reference SQL (DuckDB dialect) for the profiling and validation jobs; used by the tests only."""

from jobcells.plans.estimates_sql import _EDITION, _LISTING_CTES, _PROPRIETOR_CTES

SURVEY_EXTRACT_SQL = """
SELECT * FROM farm_census WHERE STATE_ALPHA = 'QX' AND SECTOR_DESC = 'ECONOMICS' AND COMMODITY_DESC = 'LABOR'"""

CENSUS_PARAM_VALUES_SQL = """
SELECT COMMODITY_DESC AS value, count(*) AS rows FROM farm_census WHERE SECTOR_DESC = 'ECONOMICS' GROUP BY 1"""

SLICE_CELLS_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY industry_code) AS INTEGER) AS rank
FROM published_cells WHERE area_fips = '59031' AND year = 2020 AND own_code = '5'
ORDER BY industry_code LIMIT 10"""

DISTINCT_CODES_SQL = 'SELECT DISTINCT "YEAR", Quarter, OWN_CODE, CNTY FROM establishment_quarters'

DUPLICATE_QUARTER_KEYS_SQL = """
SELECT UI_ACCT_NUM, RUN, "YEAR", Quarter, count(*) AS rows, count(DISTINCT received_at) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM establishment_quarters GROUP BY 1, 2, 3, 4 HAVING count(*) > 1"""

MISSING_VINTAGES_SQL = "SELECT DISTINCT vintage FROM nonemployer_counts WHERE vintage >= 2000"

QUARANTINE_BAD_QUARTERS_SQL = f"""
SELECT UI_ACCT_NUM, RUN, "YEAR", Quarter, received_at,
  CASE WHEN Quarter NOT IN (1, 2, 3, 4) OR Quarter IS NULL THEN 'bad_quarter'
       WHEN CNTY IS NULL THEN 'no_county'
       WHEN CNTY = '900' THEN 'statewide'
       WHEN naics IS NULL OR NOT EXISTS (SELECT 1 FROM industry_tree t WHERE t.naics6_code = q.naics
                                           AND t.naics_year = {_EDITION.format(year='q."YEAR"')}) THEN 'unknown_industry'
  END AS reason
FROM establishment_quarters q
WHERE Quarter NOT IN (1, 2, 3, 4) OR Quarter IS NULL OR CNTY IS NULL OR CNTY = '900' OR naics IS NULL
   OR NOT EXISTS (SELECT 1 FROM industry_tree t WHERE t.naics6_code = q.naics
                    AND t.naics_year = {_EDITION.format(year='q."YEAR"')})"""

SELECT_MEASURES_SQL = f"""WITH {_LISTING_CTES}, {_PROPRIETOR_CTES}
SELECT year, lvl, area_type, area_id, naics, largest_firm, coalesce(prop, 0) AS prop, coalesce(jobs, 0) AS jobs,
       coalesce(firms, 0) AS firms
FROM combined"""

# Exact counts the approximate distinct count is held against.
EXACT_DISTINCT_ESTABLISHMENTS_SQL = """
SELECT q."YEAR" AS year, a.area_type, a.area_id, count(DISTINCT concat_ws('', UI_ACCT_NUM, RUN)) AS establishments
FROM establishment_quarters q JOIN area_counties a ON a.county_fips = q.CNTY
WHERE q.Quarter IN (1, 2, 3, 4) AND q.CNTY IS NOT NULL AND q.CNTY <> '900'
GROUP BY 1, 2, 3"""

# Ordered establishment sizes the approximate quantiles are held against.
ESTABLISHMENT_SIZES_SQL = f"""WITH {_LISTING_CTES}
SELECT year, sector_code, avg_emp_annual FROM listing WHERE own_code = '5' AND avg_emp_annual IS NOT NULL"""

ANNUAL_EXTRACT_SQL = """
SELECT right(Area, 3) AS county_fips, Areaname, Periodyear, Ownership, OwnershipDesc, Code, Title, Avgemp,
       Estab, Month1, Month2, Month3, Totwage, Avgwkwage, Timeperiod
FROM state_payroll_extract WHERE Period = '00'"""
