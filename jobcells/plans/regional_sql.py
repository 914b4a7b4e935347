"""Reference SQL (DuckDB dialect) for the jobs of regional analysis, used by the tests."""

from jobcells.plans.estimates_sql import _EDITION, _LISTING_CTES, _PROPRIETOR_CTES
from jobcells.plans.forecast_sql import ANNUAL_INDICATOR_SERIES_SQL, COUNTY_LABOUR_SERIES_SQL

AREA_LABOUR_RATES_SQL = f"""
WITH s AS ({COUNTY_LABOUR_SERIES_SQL}),
c AS (
  SELECT u.county_fips, u.year, u.value AS unem, e.value AS empl
  FROM s u JOIN s e ON e.county_fips = u.county_fips AND e.year = u.year AND u.var = 'unem' AND e.var = 'empl'
  WHERE u.value IS NOT NULL AND e.value IS NOT NULL
)
SELECT a.area_type, a.area_id, c.year, count(*) AS counties, sum(unem) AS unem, sum(empl) AS empl,
       CASE WHEN sum(unem) + sum(empl) <> 0 THEN 100 * sum(unem) / (sum(unem) + sum(empl)) END AS ur
FROM c JOIN area_counties a ON a.county_fips = c.county_fips AND a.area_type IN ('region', 'metro', 'state')
GROUP BY 1, 2, 3"""

# Values joined pairwise to the next value, and each month to the record in force then.
MONTHLY_PAYROLL_JOBS_SQL = f"""
WITH cur AS (
  SELECT UI_ACCT_NUM AS a, RUN AS r, "YEAR" * 12 + (Quarter - 1) * 3 AS q0,
         arg_max({{'naics': naics, 'own': OWN_CODE, 'cnty': CNTY, 'm': [M1EMP, M2EMP, M3EMP]}}, received_at) AS f
  FROM establishment_quarters WHERE Quarter IN (1, 2, 3, 4) GROUP BY ALL
),
v AS (
  SELECT a, r, q0 + k - 1 AS mo, f.m[k] AS v FROM cur, (VALUES (1), (2), (3)) t(k) WHERE f.m[k] IS NOT NULL
),
pairs AS (SELECT *, lead(mo) OVER w AS nmo, lead(v) OVER w AS nv FROM v WINDOW w AS (PARTITION BY a, r ORDER BY mo)),
months AS (
  SELECT a, r, mo + i AS mo, CASE WHEN i = 0 THEN v ELSE v + (nv - v) * i / (nmo - mo) END AS v, i > 0 AS filled
  FROM (SELECT *, unnest(range(0, CASE WHEN nmo - mo <= 25 THEN nmo - mo ELSE 1 END)) AS i FROM pairs)
),
coded AS (
  SELECT m.*, CAST(m.mo // 12 AS INTEGER) AS year, c.f.naics AS naics, c.f.own AS own, c.f.cnty AS cnty
  FROM months m ASOF JOIN cur c ON c.a = m.a AND c.r = m.r AND m.mo >= c.q0
)
SELECT make_date(CAST(year AS BIGINT), CAST(mo % 12 + 1 AS BIGINT), 1) AS month, ar.area_type, ar.area_id, t.sector_code,
       count(*) AS establishments, sum(v) AS jobs, coalesce(sum(v) FILTER (WHERE filled), 0) AS filled_jobs
FROM coded JOIN area_counties ar ON ar.county_fips = cnty AND cnty <> '900'
JOIN industry_tree t ON t.naics6_code = coded.naics AND t.naics_year = {_EDITION.format(year="coded.year")}
WHERE own = '5'
GROUP BY ALL"""

ALLOCATE_UNPLACED_JOBS_SQL = f"""
WITH {_LISTING_CTES},
q AS (
  SELECT "YEAR" AS year, concat_ws('', UI_ACCT_NUM, RUN) AS seasid, naics, OWN_CODE AS own, CNTY AS cnty,
         arg_min({{'l': LGLNM, 't': TRDNM, 'a': concat_ws(', ', PL_ADD1, PL_ADD2), 'c': PL_CITY, 's': PL_STATE, 'z': PL_ZIP}}, Quarter) AS f,
         sum((M1EMP + M2EMP + M3EMP) / 12.0) AS jobs, sum(TOTAL_WAGES) AS w, sum(TAX_WAGES) AS x
  FROM latest WHERE Quarter IN (1, 2, 3, 4) GROUP BY ALL
),
every AS (
  SELECT * FROM q UNION
  SELECT year, equisesakey, naics, own_code, cnty,
         {{'l': lglname, 't': trdname, 'a': pl_add1, 'c': pl_city, 's': pl_state, 'z': pl_zip}}, avg_emp, total_wages, NULL
  FROM legacy_establishments
),
e AS (
  SELECT e.year, (SELECT any_value(county_fips) FROM area_counties a WHERE a.area_type = 'county' AND a.county_fips = e.cnty) AS c,
         CASE WHEN own = '5' THEN t.sector_code ELSE '0' || own END AS i, own = '5' AS private, coalesce(jobs, 0) AS jobs
  FROM every e LEFT JOIN industry_tree t ON t.naics6_code = e.naics AND t.naics_year = {_EDITION.format(year="e.year")}
),
cells AS (SELECT year, c, i, private, sum(jobs) AS placed FROM e WHERE c IS NOT NULL AND i IS NOT NULL GROUP BY ALL),
loose AS (SELECT year, c, i, sum(jobs) AS jobs FROM e WHERE c IS NULL OR i IS NULL GROUP BY ALL),
shares AS (
  SELECT l.year, l.c AS lc, l.i AS li, cells.c, cells.i, l.jobs, cells.placed,
         sum(cells.placed) OVER (PARTITION BY l.year, l.c, l.i) AS base
  FROM loose l LEFT JOIN cells ON cells.year = l.year AND (l.i = cells.i OR (l.i IS NULL AND private AND (l.c = cells.c OR l.c IS NULL)))
),
given AS (SELECT year, c, i, sum(jobs * placed / base) AS allocated FROM shares WHERE base > 0 GROUP BY ALL)
SELECT k.year, k.c AS county_fips, k.i AS naics, k.placed, coalesce(g.allocated, 0) AS allocated, k.placed + coalesce(g.allocated, 0) AS jobs
FROM cells k LEFT JOIN given g ON g.year = k.year AND g.c = k.c AND g.i = k.i
UNION ALL
SELECT DISTINCT year, lc, li, 0, jobs, jobs FROM shares WHERE coalesce(base, 0) = 0 AND jobs <> 0"""

NOWCAST_BACKTEST_SQL = f"""
WITH {_LISTING_CTES}, {_PROPRIETOR_CTES},
n AS (
  SELECT p.year + 1 AS year, p.area_type, p.area_id, p.lvl, p.naics, p.prop * (1 + coalesce(g.ws_change, 0)) AS nowcast
  FROM prop_area p
  LEFT JOIN growth g ON g.year = p.year + 1 AND g.area_type = p.area_type AND g.area_id = p.area_id AND g.naics = p.naics
  WHERE p.naics <> '10'
),
nt AS (
  SELECT * FROM n UNION ALL
  SELECT year, area_type, area_id, 0, '10', coalesce(sum(nowcast) FILTER (WHERE lvl = 2), 0) FROM n GROUP BY ALL
),
k AS (SELECT year, area_type, area_id, lvl, naics FROM nt UNION SELECT year, area_type, area_id, lvl, naics FROM prop_area)
SELECT k.*, nt.nowcast, CAST(a.prop AS DOUBLE) AS actual, CAST(u.prop AS DOUBLE) AS unchanged,
       nt.nowcast - a.prop AS error, CAST(u.prop - a.prop AS DOUBLE) AS error_unchanged
FROM k
LEFT JOIN nt ON nt.year = k.year AND nt.area_type IS NOT DISTINCT FROM k.area_type AND nt.area_id IS NOT DISTINCT FROM k.area_id AND nt.lvl = k.lvl AND nt.naics = k.naics
LEFT JOIN prop_area a ON a.year = k.year AND a.area_type IS NOT DISTINCT FROM k.area_type AND a.area_id IS NOT DISTINCT FROM k.area_id AND a.lvl = k.lvl AND a.naics = k.naics
LEFT JOIN prop_area u ON u.year + 1 = k.year AND u.area_type IS NOT DISTINCT FROM k.area_type AND u.area_id IS NOT DISTINCT FROM k.area_id AND u.lvl = k.lvl AND u.naics = k.naics
WHERE k.year IN (SELECT year FROM prop_area) AND k.year - 1 IN (SELECT year FROM prop_area)"""

_NATIONAL_CTES = f"""
vendor AS (SELECT series_id, year(date) AS year, value FROM ({ANNUAL_INDICATOR_SERIES_SQL}) WHERE source = 'vendor'),
ids AS (
  SELECT DISTINCT CASE WHEN own_code = '5' THEN naics ELSE '0' || own_code END AS naics, series_id FROM series_labels
  WHERE series_id IS NOT NULL AND (own_code = '5' OR (naics = '10' AND own_code IN ('1', '2', '3')))
),
years AS (SELECT DISTINCT year FROM vendor WHERE value IS NOT NULL),
nat AS (
  SELECT y.year, i.naics, CASE WHEN count(*) = count(v.value) THEN sum(v.value) END AS jobs
  FROM ids i CROSS JOIN years y LEFT JOIN vendor v ON v.series_id = i.series_id AND v.year = y.year GROUP BY ALL
)"""

BASE_INDUSTRY_JOBS_SQL = f"""
WITH {_LISTING_CTES}, {_NATIONAL_CTES},
s AS (
  SELECT year, naics, jobs / sum(jobs) OVER (PARTITION BY year) AS share FROM nat
  WHERE jobs IS NOT NULL AND naics IN (SELECT sector_code FROM industry_tree)
),
k AS (
  SELECT c.*, s.share, sum(employment) OVER (PARTITION BY year, area_type, area_id) AS t
  FROM area_cells c JOIN s USING (year, naics) WHERE lvl = 2
),
b AS (SELECT *, CASE WHEN employment - share * t < 0 THEN 0 ELSE employment - share * t END AS base FROM k)
SELECT year, area_type, area_id, naics, employment, share AS national_share,
       CASE WHEN t <> 0 AND share <> 0 THEN employment / t / share END AS location_quotient, base AS base_jobs,
       CASE WHEN wages IS NULL THEN NULL WHEN employment = 0 THEN 0 ELSE wages * base / employment END AS base_wages
FROM b"""

BASELINE_JOB_PROJECTION_SQL = f"""
WITH {_LISTING_CTES}, {_PROPRIETOR_CTES}, {_NATIONAL_CTES},
c AS (SELECT * FROM combined WHERE lvl = 2 AND year = (SELECT max(year) FROM combined WHERE lvl = 2)),
p AS (
  SELECT y.year, c.lvl, c.area_type, c.area_id, c.naics,
         CASE WHEN b.jobs <> 0 AND n.jobs IS NOT NULL THEN c.jobs * n.jobs / b.jobs ELSE c.jobs END AS jobs
  FROM c JOIN years y ON y.year > c.year
  LEFT JOIN nat n ON n.naics = c.naics AND n.year = y.year
  LEFT JOIN nat b ON b.naics = c.naics AND b.year = c.year
)
SELECT * FROM p UNION ALL SELECT year, 0, area_type, area_id, '10', sum(jobs) FROM p GROUP BY year, area_type, area_id"""
