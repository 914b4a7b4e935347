"""Reference SQL (DuckDB dialect) for the farm census jobs; used by the tests only."""

from jobcells.plans.estimates_sql import _LISTING_CTES, _PROPRIETOR_CTES

_NUM = r"""CASE WHEN {v} = '(D)' THEN NULL
     WHEN regexp_full_match(regexp_replace(replace({v}, ',', ''), '^\s+|\s+$', '', 'g'),
                            '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
     THEN CAST(regexp_replace(replace({v}, ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) END"""

FARM_OPERATORS_SQL = """
WITH k AS (
  SELECT * REPLACE (CASE WHEN AGG_LEVEL_DESC = 'STATE' THEN '000' ELSE COUNTY_CODE END AS COUNTY_CODE)
  FROM farm_census
  WHERE contains(SHORT_DESC, 'PRIMARY OCCUPATION, FARMING') AND contains(CLASS_DESC, 'ALL')
    AND contains(DOMAIN_DESC, 'TOTAL') AND NOT (YEAR = 2017 AND COMMODITY_DESC = 'PRODUCERS')
)
SELECT * FROM k
WHERE COUNTY_CODE IS NOT NULL AND (COUNTY_CODE <> '000' OR YEAR NOT IN (2007, 2012, 2017, 2022)
  OR SHORT_DESC = CASE YEAR
       WHEN 2007 THEN 'OPERATORS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF OPERATORS'
       WHEN 2012 THEN 'OPERATORS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF OPERATORS'
       WHEN 2017 THEN 'PRODUCERS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF PRODUCERS'
       WHEN 2022 THEN 'PRODUCERS, PRIMARY OCCUPATION, FARMING - NUMBER OF PRODUCERS' END)"""

FARM_WORKERS_SQL = """
SELECT * REPLACE (CASE WHEN AGG_LEVEL_DESC = 'STATE' THEN '000' ELSE COUNTY_CODE END AS COUNTY_CODE)
FROM farm_census
WHERE SECTOR_DESC = 'ECONOMICS' AND GROUP_DESC = 'EXPENSES' AND COMMODITY_DESC = 'LABOR'
  AND STATISTICCAT_DESC = 'WORKERS' AND DOMAIN_DESC = 'TOTAL' AND UNIT_DESC = 'NUMBER'
  AND (contains(CLASS_DESC, 'GT 150') OR contains(CLASS_DESC, 'GE 150'))"""

PARSE_WITHHELD_NUMBER_SQL = f"""
SELECT YEAR, AGG_LEVEL_DESC, COUNTY_CODE, SHORT_DESC, CLASS_DESC, VALUE, {_NUM.format(v="VALUE")} AS value_num
FROM farm_census"""

COMPLETE_PANEL_SQL = f"""
WITH ops AS ({FARM_OPERATORS_SQL}),
keys AS (SELECT DISTINCT COUNTY_CODE, COUNTY_NAME FROM ops),
periods AS (SELECT DISTINCT YEAR FROM ops)
SELECT p.YEAR, k.COUNTY_CODE, k.COUNTY_NAME, o.SHORT_DESC, {_NUM.format(v="o.VALUE")} AS prop
FROM keys k CROSS JOIN periods p
LEFT JOIN ops o ON o.COUNTY_CODE IS NOT DISTINCT FROM k.COUNTY_CODE
  AND o.COUNTY_NAME IS NOT DISTINCT FROM k.COUNTY_NAME AND o.YEAR = p.YEAR"""

_WORKER_SERIES = f"""
workers AS ({FARM_WORKERS_SQL}),
series AS (
  SELECT COUNTY_CODE AS county_code, YEAR AS year,
         sum(CASE WHEN VALUE = '(D)' THEN 0.0 ELSE {_NUM.format(v="VALUE")} END) AS workers
  FROM workers WHERE COUNTY_CODE IS NOT NULL GROUP BY 1, 2
),
panel AS (
  SELECT c.county_code, y.year FROM (SELECT DISTINCT county_code FROM series) c, range(2001, 2025) y(year)
),
interp AS (
  SELECT p.county_code, p.year,
    CASE WHEN s.county_code IS NOT NULL THEN s.workers
         ELSE (SELECT CASE WHEN b.year - a.year <= 24
                           THEN a.workers + (b.workers - a.workers) * (p.year - a.year) / (b.year - a.year) END
               FROM (SELECT * FROM series x WHERE x.county_code = p.county_code AND x.year < p.year
                     ORDER BY x.year DESC LIMIT 1) a,
                    (SELECT * FROM series z WHERE z.county_code = p.county_code AND z.year > p.year
                     ORDER BY z.year LIMIT 1) b)
    END AS workers
  FROM panel p LEFT JOIN series s ON s.county_code = p.county_code AND s.year = p.year
)"""

INTERPOLATE_LINEAR_SQL = f"WITH {_WORKER_SERIES} SELECT * FROM interp"

FILL_DOWN_UP_SQL = f"""WITH {_WORKER_SERIES}
SELECT county_code, year,
       coalesce(workers,
                (SELECT i.workers FROM interp i WHERE i.county_code = o.county_code AND i.year < o.year
                   AND i.workers IS NOT NULL ORDER BY i.year DESC LIMIT 1),
                (SELECT i.workers FROM interp i WHERE i.county_code = o.county_code AND i.year > o.year
                   AND i.workers IS NOT NULL ORDER BY i.year LIMIT 1)) AS workers
FROM interp o"""

# Operators plus hired workers per county and census year, every year of 2001-2024 added, straight
# lines between census years at most 24 years apart, then the nearest earlier (else later) value.
# Census years outside 2001-2024 anchor the lines and the fill before the range is applied.
_FARM_JOBS_CTES = f"""
farm_ops AS ({FARM_OPERATORS_SQL}),
farm_wrk AS ({FARM_WORKERS_SQL}),
farm_op_counts AS (
  SELECT COUNTY_CODE AS county_code, YEAR AS year,
         sum(CASE WHEN VALUE = '(D)' THEN 0.0 ELSE {_NUM.format(v="VALUE")} END) AS operators
  FROM farm_ops GROUP BY 1, 2
),
farm_wrk_counts AS (
  SELECT COUNTY_CODE AS county_code, YEAR AS year,
         sum(CASE WHEN VALUE = '(D)' THEN 0.0 ELSE {_NUM.format(v="VALUE")} END) AS workers
  FROM farm_wrk WHERE COUNTY_CODE IS NOT NULL GROUP BY 1, 2
),
farm_series AS (
  SELECT coalesce(o.county_code, w.county_code) AS county_code, coalesce(o.year, w.year) AS year,
         coalesce(o.operators, 0.0) + coalesce(w.workers, 0.0) AS farm_jobs
  FROM farm_op_counts o FULL OUTER JOIN farm_wrk_counts w ON o.county_code = w.county_code AND o.year = w.year
),
farm_panel AS (
  SELECT c.county_code, y.year FROM (SELECT DISTINCT county_code FROM farm_series) c, range(2001, 2025) y(year)
  UNION SELECT county_code, year FROM farm_series
),
farm_interp AS (
  SELECT p.county_code, p.year,
    CASE WHEN s.county_code IS NOT NULL THEN s.farm_jobs
         ELSE (SELECT CASE WHEN b.year - a.year <= 24
                           THEN a.farm_jobs + (b.farm_jobs - a.farm_jobs) * (p.year - a.year) / (b.year - a.year) END
               FROM (SELECT * FROM farm_series x WHERE x.county_code = p.county_code AND x.year < p.year
                     ORDER BY x.year DESC LIMIT 1) a,
                    (SELECT * FROM farm_series z WHERE z.county_code = p.county_code AND z.year > p.year
                     ORDER BY z.year LIMIT 1) b)
    END AS farm_jobs
  FROM farm_panel p LEFT JOIN farm_series s ON s.county_code = p.county_code AND s.year = p.year
),
farm AS (
  SELECT county_code, year,
         coalesce(farm_jobs,
                  (SELECT i.farm_jobs FROM farm_interp i WHERE i.county_code = o.county_code AND i.year < o.year
                     AND i.farm_jobs IS NOT NULL ORDER BY i.year DESC LIMIT 1),
                  (SELECT i.farm_jobs FROM farm_interp i WHERE i.county_code = o.county_code AND i.year > o.year
                     AND i.farm_jobs IS NOT NULL ORDER BY i.year LIMIT 1)) AS farm_jobs
  FROM farm_interp o
  WHERE year BETWEEN 2001 AND 2024
)"""

FARM_EMPLOYMENT_SQL = f"WITH {_FARM_JOBS_CTES} SELECT * FROM farm"

ADD_FARM_JOBS_SQL = f"""WITH {_LISTING_CTES}, {_PROPRIETOR_CTES}, {_FARM_JOBS_CTES},
ag AS (
  SELECT f.year, m.area_type, m.area_id, sum(f.farm_jobs) AS ag_jobs
  FROM farm f JOIN area_counties m ON f.county_code = m.county_fips
  WHERE f.county_code <> '000' AND m.area_type <> 'state'
  GROUP BY 1, 2, 3
  UNION ALL
  SELECT f.year, s.area_type, s.area_id, f.farm_jobs AS ag_jobs
  FROM farm f JOIN (SELECT DISTINCT area_type, area_id FROM area_counties WHERE area_type = 'state') s ON true
  WHERE f.county_code = '000'
)
SELECT coalesce(c.year, ag.year) AS year, coalesce(c.lvl, 2) AS lvl, coalesce(c.area_type, ag.area_type) AS area_type,
       coalesce(c.area_id, ag.area_id) AS area_id, CASE WHEN ag.year IS NULL THEN c.naics ELSE '11' END AS naics,
       coalesce(c.ws, 0) AS ws, coalesce(c.prop, 0.0) AS prop, coalesce(ag.ag_jobs, 0.0) AS ag_jobs,
       coalesce(c.jobs, 0.0) + coalesce(ag.ag_jobs, 0.0) AS jobs, coalesce(c.inc, 0.0) AS inc, coalesce(c.firms, 0.0) AS firms
FROM combined c FULL OUTER JOIN (SELECT *, 2 AS lvl, '11' AS naics FROM ag WHERE ag_jobs > 0) ag
  ON ag.lvl = c.lvl AND ag.naics = c.naics AND ag.year = c.year AND ag.area_type = c.area_type AND ag.area_id = c.area_id"""
