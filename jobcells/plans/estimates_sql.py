"""Reference SQL for the estimates jobs, written independently of the Spark code.

Each constant states in plain SQL (DuckDB dialect, tables as views under
their names) what one job returns.  The test suite runs them on small
tables and compares with the Spark results; they are not used at run time.
"""

# Edition in force for a data year: the latest edition not after it, else the first.
_EDITION = """coalesce(
    (SELECT max(naics_year) FROM industry_tree e WHERE e.naics_year <= {year}),
    (SELECT min(naics_year) FROM industry_tree))"""


def _round_half_even(x: str) -> str:
    return (
        f"CAST(CASE WHEN abs(({x}) - (floor({x}) + 0.5)) <= 1e-6 THEN round_even(floor({x}) + 0.5, 0) "
        f"ELSE round_even({x}, 0) END AS BIGINT)"
    )


_LISTING_CTES = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY UI_ACCT_NUM, RUN, "YEAR", Quarter ORDER BY received_at DESC) AS rn
    FROM establishment_quarters) WHERE rn = 1
),
quarterly AS (
  SELECT "YEAR" AS year, concat_ws('', UI_ACCT_NUM, RUN) AS seasid, naics AS naics6_code, OWN_CODE AS own_code,
         CNTY AS county_fips,
         arg_min({{'lglname': LGLNM, 'trdname': TRDNM, 'pl_add': concat_ws(', ', PL_ADD1, PL_ADD2),
                   'pl_city': PL_CITY, 'pl_state': PL_STATE, 'pl_zip': PL_ZIP}}, Quarter) AS f,
         sum((M1EMP + M2EMP + M3EMP) / 12.0) AS avg_emp_annual,
         sum(TOTAL_WAGES) AS tot_wages_annual,
         sum(TAX_WAGES) AS tax_wages_annual
  FROM latest
  WHERE Quarter IN (1, 2, 3, 4) AND CNTY IS NOT NULL AND CNTY <> '900'
  GROUP BY ALL
),
stacked AS (
  SELECT year, seasid, naics6_code, own_code, county_fips, f.lglname AS lglname, f.trdname AS trdname,
         f.pl_add AS pl_add, f.pl_city AS pl_city, f.pl_state AS pl_state, f.pl_zip AS pl_zip,
         avg_emp_annual, tot_wages_annual, tax_wages_annual
  FROM quarterly
  UNION
  SELECT year, equisesakey, naics, own_code, cnty, lglname, trdname, pl_add1, pl_city, pl_state, pl_zip,
         avg_emp, total_wages, CAST(NULL AS DOUBLE)
  FROM legacy_establishments
),
listing AS (
  SELECT s.*, t.naics_year, t.naics5_code, t.naics4_code, t.naics3_code, t.sector_code, t.supersector_code
  FROM stacked s JOIN industry_tree t
    ON t.naics6_code = s.naics6_code AND t.naics_year = {_EDITION.format(year="s.year")}
),
own_cells AS (
  SELECT year, lvl, county_fips, own_code, code AS naics,
         sum(avg_emp_annual) AS employment, sum(tot_wages_annual) AS wages,
         max(avg_emp_annual) AS largest_firm, count(*) AS total_firms
  FROM (
    SELECT year, 1 AS lvl, county_fips, own_code, supersector_code AS code, avg_emp_annual, tot_wages_annual FROM listing
    UNION ALL SELECT year, 2, county_fips, own_code, sector_code, avg_emp_annual, tot_wages_annual FROM listing
    UNION ALL SELECT year, 3, county_fips, own_code, naics3_code, avg_emp_annual, tot_wages_annual FROM listing
    UNION ALL SELECT year, 4, county_fips, own_code, naics4_code, avg_emp_annual, tot_wages_annual FROM listing
    UNION ALL SELECT year, 5, county_fips, own_code, naics5_code, avg_emp_annual, tot_wages_annual FROM listing
    UNION ALL SELECT year, 6, county_fips, own_code, naics6_code, avg_emp_annual, tot_wages_annual FROM listing
  )
  GROUP BY ALL
),
county_cells AS (
  SELECT year, lvl, county_fips, naics, employment, wages, largest_firm, total_firms
  FROM own_cells WHERE own_code = '5'
  UNION ALL
  SELECT year, lvl, county_fips,
         CASE WHEN lvl = 1 THEN '1001' ELSE '0' || repeat(own_code, lvl - 1) END AS naics,
         sum(employment), sum(wages), max(largest_firm), sum(total_firms)
  FROM own_cells WHERE own_code NOT IN ('0', '5')
  GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT year, 0, county_fips, '10', sum(employment), sum(wages), max(largest_firm), sum(total_firms)
  FROM own_cells WHERE lvl = 1
  GROUP BY 1, 3
),
area_cells AS (
  SELECT c.year, c.lvl, a.area_type, a.area_id, c.naics,
         {_round_half_even("sum(c.employment)")} AS employment,
         sum(c.wages) AS wages,
         {_round_half_even("max(c.largest_firm)")} AS largest_firm,
         sum(c.total_firms) AS total_firms
  FROM county_cells c JOIN area_counties a ON a.county_fips = c.county_fips
  WHERE NOT (c.county_fips = '900' AND c.year = 2006)
  GROUP BY c.year, c.lvl, a.area_type, a.area_id, c.naics
),
growth AS (
  SELECT year, area_type, area_id, lvl, naics, employment AS ws,
         coalesce(CASE WHEN prev = 0 THEN 0.0 ELSE (employment - prev) / prev END, 0.0) AS ws_change
  FROM (
    SELECT *, lag(employment) OVER (PARTITION BY area_type, area_id, lvl, naics ORDER BY year) AS prev
    FROM area_cells WHERE lvl <= 3)
)"""

ESTABLISHMENT_YEARS_SQL = f"WITH {_LISTING_CTES} SELECT * FROM listing"

COUNTY_CELLS_SQL = f"WITH {_LISTING_CTES} SELECT * FROM county_cells"

WAGE_SALARY_ESTIMATES_SQL = f"WITH {_LISTING_CTES} SELECT * FROM area_cells"

GROWTH_RATE_SQL = f"WITH {_LISTING_CTES} SELECT * FROM growth"

LEVEL_TOTALS_SQL = f"""WITH {_LISTING_CTES}
SELECT year, lvl, area_type, sum(employment) AS employment, sum(wages) AS wages,
       max(largest_firm) AS largest_firm, sum(total_firms) AS total_firms
FROM area_cells GROUP BY year, lvl, area_type"""

DUPLICATE_CELL_KEYS_SQL = f"""WITH {_LISTING_CTES}
SELECT year, area_id, naics, count(*) AS cells, count(DISTINCT lvl) AS levels
FROM area_cells GROUP BY year, area_id, naics HAVING count(*) > 1"""

CLEAN_ESTABLISHMENT_QUARTERS_SQL = """
SELECT "YEAR" AS year, Quarter AS qtr, concat_ws('', UI_ACCT_NUM, RUN) AS seasid, EIN, UI_ACCT_NUM, RUN, LGLNM, TRDNM,
       PL_ADD1, PL_ADD2, PL_CITY, PL_STATE, PL_ZIP, naics, OWN_CODE, CNTY AS county_fips, LATITUDE, LONGITUDE,
       M1EMP AS m1emp, M2EMP AS m2emp, M3EMP AS m3emp, (M1EMP + M2EMP + M3EMP) / 3.0 AS avg_emp,
       (M1EMP + M2EMP + M3EMP) / 3.0 / 4.0 AS avg_emp_annual_share, TOTAL_WAGES AS total_wages, TAX_WAGES AS tax_wages
FROM establishment_quarters
WHERE Quarter IN (1, 2, 3, 4) AND CNTY <> '900'"""

PAYROLL_JOBS_BY_AREA_SECTOR_SQL = f"""
WITH est AS (
  SELECT "YEAR" AS year, concat_ws('', UI_ACCT_NUM, RUN) AS seasid, naics, CNTY AS county_fips,
         sum((M1EMP + M2EMP + M3EMP) / 12.0) AS jobs, sum(TOTAL_WAGES) AS wages
  FROM establishment_quarters
  WHERE Quarter IN (1, 2, 3, 4) AND CNTY IS NOT NULL AND CNTY <> '900' AND OWN_CODE = '5'
  GROUP BY ALL
), sect AS (
  SELECT est.*, t.sector_code FROM est JOIN industry_tree t
    ON t.naics6_code = est.naics AND t.naics_year = {_EDITION.format(year="est.year")}
)
SELECT s.year, a.area_type, a.area_id, s.sector_code AS naics,
       {_round_half_even("sum(s.jobs)")} AS employment, sum(s.wages) AS wages,
       {_round_half_even("max(s.jobs)")} AS largest_firm, count(*) AS total_firms
FROM sect s JOIN area_counties a ON a.county_fips = s.county_fips
GROUP BY 1, 2, 3, 4"""

_PROPRIETOR_CTES = f"""
prop_county AS (
  SELECT r.vintage AS year, r.county AS county_fips, r.naics,
         CASE WHEN r.naics = '10' THEN 0
              WHEN EXISTS (SELECT 1 FROM industry_tree t WHERE t.naics_year = r.ed AND t.sector_code = r.naics) THEN 2
              WHEN EXISTS (SELECT 1 FROM industry_tree t WHERE t.naics_year = r.ed AND t.naics3_code = r.naics) THEN 3
         END AS lvl,
         r.nestab AS prop, r.nrcptot AS inc, r.nestab_f AS f_prop, r.nrcptot_f AS f_inc
  FROM (SELECT *, CASE WHEN industry_code = '00' THEN '10' ELSE industry_code END AS naics,
               {_EDITION.format(year="vintage")} AS ed
        FROM nonemployer_counts) r
),
prop_area AS (
  SELECT p.year, a.area_type, a.area_id, p.lvl, p.naics, sum(p.prop) AS prop, sum(p.inc) AS inc,
         count(p.f_prop) AS f_prop, count(p.f_inc) AS f_inc
  FROM prop_county p LEFT JOIN area_counties a ON a.county_fips = p.county_fips
  WHERE p.lvl IN (0, 2, 3)
  GROUP BY 1, 2, 3, 4, 5
),
next_year AS (
  SELECT p.year + 1 AS year, p.area_type, p.area_id, p.lvl, p.naics,
         CAST(p.prop AS DOUBLE) * (1 + coalesce(g.ws_change, 0)) AS prop,
         CAST(p.inc AS DOUBLE) * (1 + coalesce(g.ws_change, 0)) AS inc, p.f_prop, p.f_inc
  FROM prop_area p
  LEFT JOIN growth g ON g.year = p.year + 1 AND g.area_type = p.area_type AND g.area_id = p.area_id AND g.naics = p.naics
  WHERE p.year = (SELECT max(year) FROM prop_area) AND p.naics <> '10'
),
nowcast AS (
  SELECT year, area_type, area_id, lvl, naics, CAST(prop AS DOUBLE) AS prop, CAST(inc AS DOUBLE) AS inc, f_prop, f_inc
  FROM prop_area
  UNION ALL SELECT * FROM next_year
  UNION ALL
  SELECT year, area_type, area_id, 0, '10', coalesce(sum(prop) FILTER (WHERE lvl = 2), 0.0),
         coalesce(sum(inc) FILTER (WHERE lvl = 2), 0.0), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
  FROM next_year GROUP BY year, area_type, area_id
),
combined AS (
  SELECT coalesce(w.year, p.year) AS year, coalesce(w.lvl, p.lvl) AS lvl, coalesce(w.area_type, p.area_type) AS area_type,
         coalesce(w.area_id, p.area_id) AS area_id, coalesce(w.naics, p.naics) AS naics,
         coalesce(w.employment, 0) AS ws, coalesce(w.wages, 0.0) AS incws, coalesce(w.largest_firm, 0) AS largest_firm,
         coalesce(w.total_firms, 0) AS firmws, coalesce(p.prop, 0.0) AS prop, coalesce(p.inc, 0.0) AS incp,
         coalesce(w.employment, 0) + coalesce(p.prop, 0.0) AS jobs,
         coalesce(w.wages, 0.0) + coalesce(p.inc, 0.0) AS inc,
         coalesce(w.total_firms, 0) + coalesce(p.prop, 0.0) AS firms,
         p.f_prop, p.f_inc
  FROM area_cells w
  FULL OUTER JOIN (SELECT * FROM nowcast WHERE prop + inc > 0 AND year IN (SELECT year FROM area_cells)) p
    ON w.year IS NOT DISTINCT FROM p.year AND w.lvl IS NOT DISTINCT FROM p.lvl
   AND w.area_type IS NOT DISTINCT FROM p.area_type AND w.area_id IS NOT DISTINCT FROM p.area_id
   AND w.naics IS NOT DISTINCT FROM p.naics
)"""

PROPRIETOR_COUNTY_CELLS_SQL = f"WITH {_LISTING_CTES}, {_PROPRIETOR_CTES} SELECT * FROM prop_county"

PROPRIETOR_AREA_CELLS_SQL = f"WITH {_LISTING_CTES}, {_PROPRIETOR_CTES} SELECT * FROM prop_area"

NOWCAST_PROPRIETORS_SQL = f"WITH {_LISTING_CTES}, {_PROPRIETOR_CTES} SELECT * FROM nowcast"

COMBINED_JOB_ESTIMATES_SQL = f"WITH {_LISTING_CTES}, {_PROPRIETOR_CTES} SELECT * FROM combined"

REGION_ROLLUP_SQL = f"""WITH {_LISTING_CTES}, {_PROPRIETOR_CTES}
SELECT c.year, c.lvl, a.area_id, c.naics, sum(c.ws) AS ws, sum(c.incws) AS incws, sum(c.firmws) AS firmws,
       sum(c.prop) AS prop, sum(c.incp) AS incp, sum(c.jobs) AS jobs, sum(c.inc) AS inc, sum(c.firms) AS firms,
       max(c.largest_firm) AS largest_firm
FROM combined c JOIN area_counties a ON a.county_fips = right(c.area_id, 3) AND a.area_type = 'region'
WHERE c.area_type = 'county'
GROUP BY 1, 2, 3, 4"""

PUBLISHED_CELL_DRIFT_SQL = f"""WITH {_LISTING_CTES}, {_PROPRIETOR_CTES},
est AS (
  SELECT year, area_type, area_id,
         CASE WHEN lvl = 0 THEN '0' WHEN naics IN ('01', '02', '03') THEN substr(naics, 2, 1) ELSE '5' END AS own_code,
         CASE WHEN lvl = 2 AND naics IN ('01', '02', '03') THEN '10' ELSE naics END AS industry_code,
         CAST(ws AS DOUBLE) AS payroll_jobs
  FROM combined
  WHERE area_type IN ('county', 'state') AND ((lvl = 0 AND naics = '10') OR lvl = 2)
),
pub AS (
  SELECT year, area_fips AS area_id, own_code, industry_code, annual_avg_emplvl AS published
  FROM published_cells WHERE year IN (SELECT year FROM est)
)
SELECT coalesce(e.year, p.year) AS year, coalesce(e.area_id, p.area_id) AS area_id,
       coalesce(e.own_code, p.own_code) AS own_code, coalesce(e.industry_code, p.industry_code) AS industry_code,
       e.area_type, e.payroll_jobs, p.published, e.payroll_jobs - p.published AS diff,
       CASE WHEN p.published <> 0 THEN (e.payroll_jobs - p.published) / p.published END AS rel_diff,
       abs(e.payroll_jobs - p.published) > 1 AS drifted,
       e.year IS NOT NULL AS in_estimates, p.year IS NOT NULL AS in_published
FROM est e FULL OUTER JOIN pub p
  ON e.year = p.year AND e.area_id = p.area_id AND e.own_code = p.own_code AND e.industry_code = p.industry_code"""

_DISCLOSURE_CTES = """
scoped AS (
  SELECT year, area_type, area_id,
         CASE WHEN lvl = 0 THEN 0 ELSE 2 END AS ind_lvl,
         CASE WHEN lvl = 2 AND naics IN ('01', '02', '03') THEN substr(naics, 2, 1) ELSE naics END AS ind_code,
         CASE WHEN lvl = 0 THEN '0' WHEN naics IN ('01', '02', '03') THEN substr(naics, 2, 1) ELSE '5' END AS own_code,
         jobs, firms, largest_firm
  FROM combined
  WHERE (lvl = 0 AND naics = '10') OR lvl = 2
),
pub AS (
  SELECT s.*, p.annual_avg_emplvl AS published
  FROM scoped s LEFT JOIN published_cells p
    ON p.year = s.year AND p.area_fips = s.area_id AND p.own_code = s.own_code
      AND p.industry_code = CASE WHEN s.own_code IN ('0', '1', '2', '3') THEN '10' ELSE s.ind_code END
),
prim AS (
  SELECT *,
    coalesce(
      (CASE WHEN jobs IS NULL OR largest_firm IS NULL THEN NULL
            WHEN jobs <> 0 THEN largest_firm / jobs >= 0.8
            WHEN largest_firm > 0 THEN TRUE
            WHEN largest_firm < 0 THEN FALSE END
       OR firms <= 3)
      AND abs(jobs - published) > 1, TRUE) AS primary_flag
  FROM pub
),
comp AS (
  SELECT *,
    (sum(CASE WHEN primary_flag THEN 1 ELSE 0 END) OVER (PARTITION BY area_id, ind_lvl, year) = 1
     AND NOT primary_flag
     AND row_number() OVER (PARTITION BY area_id, ind_lvl, year
                            ORDER BY primary_flag, jobs ASC NULLS LAST, ind_code) = 1) AS complementary_flag
  FROM prim
),
flags AS (
  SELECT year, area_type, area_id, ind_lvl, ind_code, own_code, jobs, CAST(firms AS DOUBLE) AS firms,
         CASE WHEN primary_flag OR complementary_flag THEN NULL ELSE largest_firm END AS largest_firm,
         published, primary_flag, complementary_flag, primary_flag OR complementary_flag AS final_flag,
         CASE WHEN primary_flag OR complementary_flag THEN NULL ELSE jobs END AS final_jobs
  FROM comp
)"""

SUPPRESSION_FLAGS_SQL = f"WITH {_LISTING_CTES}, {_PROPRIETOR_CTES}, {_DISCLOSURE_CTES} SELECT * FROM flags"

RELEASE_JOBS_SQL = f"""WITH {_LISTING_CTES}, {_PROPRIETOR_CTES}, {_DISCLOSURE_CTES}
SELECT year, right(area_id, 3) AS area_id, ind_code, final_jobs AS jobs FROM flags WHERE year >= 2001"""

SUPPRESSED_TOTALS_SQL = f"""WITH {_LISTING_CTES}, {_PROPRIETOR_CTES}, {_DISCLOSURE_CTES}
SELECT year, area_type, area_id, ind_lvl, coalesce(sum(jobs), 0.0) AS total_jobs
FROM flags WHERE final_flag GROUP BY year, area_type, area_id, ind_lvl
UNION ALL
SELECT year, area_type, NULL, ind_lvl, coalesce(sum(jobs), 0.0)
FROM flags WHERE final_flag GROUP BY year, area_type, ind_lvl"""

MARGIN_DISCLOSURE_CHECK_SQL = f"""WITH {_LISTING_CTES}, {_PROPRIETOR_CTES}, {_DISCLOSURE_CTES},
bridge AS (
  SELECT DISTINCT c.area_id AS county_area_id, p.area_id AS parent_id
  FROM area_counties c JOIN area_counties p ON p.county_fips = c.county_fips
  WHERE c.area_type = 'county' AND p.area_type IN ('region', 'state')
),
members AS (
  SELECT f.year, f.ind_code, b.parent_id, f.area_id AS county_area_id, f.final_flag
  FROM flags f JOIN bridge b ON b.county_area_id = f.area_id
)
SELECT m.year, m.ind_code, m.parent_id AS area_id,
       max(CASE WHEN m.final_flag THEN m.county_area_id END) AS county_area_id, count(*) AS member_cells
FROM members m
WHERE EXISTS (SELECT 1 FROM flags p WHERE p.year = m.year AND p.ind_code = m.ind_code
              AND p.area_id = m.parent_id AND NOT p.final_flag)
GROUP BY 1, 2, 3
HAVING sum(CASE WHEN m.final_flag THEN 1 ELSE 0 END) = 1"""


def _release_sql(quarters_filter: str = "") -> str:
    """The public jobs table, with the quarterly records optionally restricted."""
    ctes = _LISTING_CTES
    if quarters_filter:
        ctes = ctes.replace("FROM establishment_quarters)", f"FROM establishment_quarters WHERE {quarters_filter})", 1)
    return f"""WITH {ctes}, {_PROPRIETOR_CTES}, {_DISCLOSURE_CTES}
SELECT year, right(area_id, 3) AS area_id, ind_code, final_jobs AS jobs FROM flags WHERE year >= 2001"""


COMPARE_VINTAGES_SQL = f"""
SELECT coalesce(c.year, p.year) AS year, coalesce(c.area_id, p.area_id) AS area_id,
       coalesce(c.ind_code, p.ind_code) AS ind_code, c.jobs AS jobs_current, p.jobs AS jobs_prior,
       c.jobs - p.jobs AS diff, c.year IS NOT NULL AS in_current, p.year IS NOT NULL AS in_prior
FROM ({_release_sql()}) c
FULL OUTER JOIN ({_release_sql("received_at <= TIMESTAMPTZ '2025-03-31 23:59:59+00'")}) p
  ON c.year = p.year AND c.area_id IS NOT DISTINCT FROM p.area_id AND c.ind_code = p.ind_code"""

NOWCAST_PROPRIETORS_TO_LATEST_SQL = f"""WITH RECURSIVE {_LISTING_CTES}, {_PROPRIETOR_CTES},
g AS (SELECT year, area_type, area_id, naics, max(ws_change) AS g FROM growth GROUP BY ALL),
bounds AS (SELECT (SELECT max(year) FROM prop_area) AS y, (SELECT max(year) FROM area_cells) AS l),
steps AS (
  SELECT year, area_type, area_id, lvl, naics, CAST(prop AS DOUBLE) AS prop, CAST(inc AS DOUBLE) AS inc, f_prop, f_inc
  FROM prop_area WHERE year = (SELECT y FROM bounds) AND naics <> '10'
  UNION ALL
  SELECT s.year + 1, s.area_type, s.area_id, s.lvl, s.naics, s.prop * (1 + coalesce(g.g, 0)),
         s.inc * (1 + coalesce(g.g, 0)), s.f_prop, s.f_inc
  FROM steps s LEFT JOIN g ON g.year = s.year + 1 AND g.area_type = s.area_type AND g.area_id = s.area_id
                          AND g.naics = s.naics
  WHERE s.year < (SELECT l FROM bounds)
),
advanced AS (SELECT * FROM steps WHERE year > (SELECT y FROM bounds))
SELECT year, area_type, area_id, lvl, naics, CAST(prop AS DOUBLE) AS prop, CAST(inc AS DOUBLE) AS inc, f_prop, f_inc
FROM prop_area
UNION ALL SELECT * FROM advanced
UNION ALL
SELECT year, area_type, area_id, 0, '10', coalesce(sum(prop) FILTER (WHERE lvl = 2), 0.0),
       coalesce(sum(inc) FILTER (WHERE lvl = 2), 0.0), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
FROM advanced GROUP BY year, area_type, area_id"""


# The state at a month's end, worked out from scratch for every month.
QUARTER_REVISION_HISTORY_SQL = """
WITH q AS (SELECT DISTINCT * FROM establishment_quarters WHERE Quarter IN (1, 2, 3, 4)),
ends AS (SELECT DISTINCT "YEAR" AS y, Quarter AS q, last_day(CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS as_of FROM q),
held AS (
  SELECT e.y, e.q, e.as_of, r.UI_ACCT_NUM, r.RUN, arg_max({'j': (M1EMP + M2EMP + M3EMP) / 3, 'w': TOTAL_WAGES}, received_at) AS f
  FROM ends e JOIN q r ON r."YEAR" = e.y AND r.Quarter = e.q AND CAST(r.received_at AT TIME ZONE 'UTC' AS DATE) <= e.as_of
  GROUP BY ALL
),
state AS (
  SELECT y AS year, q AS qtr, as_of, count(*) AS establishments, coalesce(sum(f.j), 0) AS jobs, coalesce(sum(f.w), 0) AS wages
  FROM held GROUP BY ALL
)
SELECT *, CASE WHEN last_jobs <> 0 THEN jobs / last_jobs END AS job_share
FROM (SELECT *, last_value(jobs) OVER (PARTITION BY year, qtr ORDER BY as_of
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_jobs FROM state)"""

JOB_CREATION_AND_LOSS_SQL = f"""
WITH {_LISTING_CTES},
p AS (SELECT * FROM listing WHERE own_code = '5'),
years AS (SELECT DISTINCT a.year FROM p a WHERE a.year - 1 IN (SELECT year FROM p)),
j AS (
  SELECT a.area_type, a.area_id, p.sector_code, p.seasid, p.year, coalesce(sum(avg_emp_annual), 0) AS jobs
  FROM p JOIN area_counties a USING (county_fips) GROUP BY ALL
),
m AS (
  SELECT coalesce(n.area_type, b.area_type) AS area_type, coalesce(n.area_id, b.area_id) AS area_id,
         coalesce(n.sector_code, b.sector_code) AS sector_code, coalesce(n.year, b.year + 1) AS year,
         coalesce(n.jobs, 0) AS now, coalesce(b.jobs, 0) AS was
  FROM j n FULL JOIN j b ON n.area_type = b.area_type AND n.area_id = b.area_id AND n.sector_code = b.sector_code
                        AND n.seasid = b.seasid AND n.year = b.year + 1
)
SELECT year, area_type, area_id, sector_code, sum(now) AS jobs,
       coalesce(sum(now) FILTER (WHERE was = 0), 0) AS opened, coalesce(sum(was) FILTER (WHERE now = 0), 0) AS closed,
       coalesce(sum(now - was) FILTER (WHERE was <> 0 AND now <> 0 AND now - was >= 1e-6), 0) AS expanded,
       coalesce(sum(was - now) FILTER (WHERE was <> 0 AND now <> 0 AND was - now >= 1e-6), 0) AS contracted,
       count(*) FILTER (WHERE was = 0) AS units_opened, count(*) FILTER (WHERE now = 0) AS units_closed
FROM m WHERE year IN (SELECT year FROM years) AND (now <> 0 OR was <> 0)
GROUP BY ALL"""

EMPLOYER_DISCLOSURE_AUDIT_SQL = f"""
WITH {_LISTING_CTES},
r AS (
  SELECT l."YEAR" AS year, a.area_type, a.area_id, t.sector_code, UI_ACCT_NUM || '/' || RUN AS unit,
         coalesce('e' || EIN, 'a' || UI_ACCT_NUM) AS employer, (M1EMP + M2EMP + M3EMP) / 12 AS jobs
  FROM latest l JOIN area_counties a ON a.county_fips = l.CNTY
  JOIN industry_tree t ON t.naics6_code = l.naics AND t.naics_year = {_EDITION.format(year='l."YEAR"')}
  WHERE Quarter IN (1, 2, 3, 4) AND CNTY <> '900' AND OWN_CODE = '5'
),
u AS (SELECT year, area_type, area_id, sector_code, unit, coalesce(sum(jobs), 0) AS jobs FROM r GROUP BY ALL),
e AS (SELECT year, area_type, area_id, sector_code, employer, coalesce(sum(jobs), 0) AS jobs FROM r GROUP BY ALL),
uc AS (SELECT year, area_type, area_id, sector_code, sum(jobs) AS jobs, count(*) AS establishments, max(jobs) AS largest_establishment FROM u GROUP BY ALL),
ec AS (SELECT year, area_type, area_id, sector_code, count(*) AS employers, max(jobs) AS largest_employer FROM e GROUP BY ALL)
SELECT * FROM uc JOIN ec USING (year, area_type, area_id, sector_code)
WHERE (employers <= 3 OR (jobs <> 0 AND largest_employer / jobs >= 0.8 - 1e-9))
  AND NOT (establishments <= 3 OR (jobs <> 0 AND largest_establishment / jobs >= 0.8 - 1e-9))"""
