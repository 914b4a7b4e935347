"""Reference SQL (DuckDB dialect) for the forecast-input jobs; used by the tests only."""

from jobcells.plans.estimates_sql import _LISTING_CTES, _PROPRIETOR_CTES

_YEARS = list(range(2001, 2025))

_MATRIX_CTES = f"""{_LISTING_CTES}, {_PROPRIETOR_CTES},
owned AS (
  SELECT *, CASE WHEN lvl = 0 THEN '0' WHEN naics IN ('01', '02', '03') THEN substr(naics, 2, 1) ELSE '5' END AS own_code,
         CASE WHEN lvl = 2 AND naics IN ('01', '02', '03') THEN '10' ELSE naics END AS code
  FROM combined WHERE (lvl = 0 AND naics = '10') OR lvl = 2
),
labelled AS (
  SELECT o.*, l.ind, CASE WHEN o.own_code IN ('1', '2', '3') THEN '100' ELSE o.code END AS out_code
  FROM owned o JOIN series_labels l ON l.naics = o.code AND l.own_code = o.own_code AND l.ind IS NOT NULL
),
vals AS (
  SELECT area_type, area_id, year, out_code AS naics, ind, m.measure, m.value
  FROM labelled, LATERAL (VALUES ('jobs', CAST(jobs AS DOUBLE)), ('ws', CAST(ws AS DOUBLE)), ('inc', inc),
                                 ('incws', incws), ('incp', incp), ('prop', prop)) AS m(measure, value)
),
all_vals AS (
  SELECT * FROM vals
  UNION ALL
  SELECT area_type, area_id, year, '200', 'ttu', measure, value FROM vals
  WHERE ind IN ('tradewh', 'traderet', 'transware', 'util')
),
named AS (
  SELECT area_type, area_id, naics, year, value,
         measure || '_' || ind || '_' || CASE WHEN area_type = 'state' THEN 'qx'
                                             WHEN area_type = 'county' THEN 'c' || right(area_id, 3)
                                             ELSE lower(area_id) END AS var
  FROM all_vals
),
cells AS (
  SELECT area_type, area_id, var, naics, year, coalesce(sum(value), 0.0) AS v FROM named GROUP BY ALL
),
matrix AS (
  SELECT area_type, area_id, var, naics,
         {", ".join(f'max(v) FILTER (WHERE year = {y}) AS "{y}"' for y in _YEARS)}
  FROM cells GROUP BY area_type, area_id, var, naics
)"""

FORECAST_JOBS_MATRIX_SQL = f"WITH {_MATRIX_CTES} SELECT * FROM matrix"

EXPORT_BY_AREA_LEVEL_SQL = f"""WITH {_MATRIX_CTES}
SELECT area_type, var, {", ".join(f'"{y}"' for y in _YEARS)} FROM matrix WHERE area_type IN ('county', 'state', 'region')"""

_BANDS = [("pop04", 0, 4), ("pop419", 4, 19), ("pop1924", 19, 24), ("pop2444", 24, 44),
          ("pop4464", 44, 64), ("pop6474", 64, 74), ("pop7484", 74, 84), ("pop84", 84, None)]


def _band_sum(name: str, lo: int, hi: int | None) -> str:
    cond = f"age >= {lo}" + (f" AND age < {hi}" if hi is not None else "")
    return (f"CASE WHEN count(*) FILTER (WHERE {cond}) = count(totalpopulation) FILTER (WHERE {cond}) "
            f"THEN sum(totalpopulation) FILTER (WHERE {cond}) END AS {name}")


DEMOGRAPHIC_DRIVERS_SQL = f"""
WITH bands AS (
  SELECT year, {", ".join(_band_sum(n, lo, hi) for n, lo, hi in _BANDS)}
  FROM population_by_age WHERE countyfips = 0 GROUP BY year
), est AS (
  SELECT year, births, deaths, netmig, totalpopulation AS poptot, households AS hh, totalhousingunits AS hu
  FROM county_demographics WHERE countyfips = 0 AND datatype = 'Estimate'
), comp AS (
  SELECT * FROM est
  UNION ALL
  SELECT year, births, deaths, netmig, totalpopulation, households, CAST(NULL AS DOUBLE)
  FROM county_demographics WHERE countyfips = 0 AND datatype = 'Projection' AND year NOT IN (SELECT year FROM est)
), lab AS (
  SELECT year,
         CASE WHEN count(*) = count(laborforce) THEN sum(laborforce) END AS lf,
         CASE WHEN count(*) = count(cni_pop_16pl) THEN sum(cni_pop_16pl) END AS cni16
  FROM workforce_flows WHERE state_fips = '59' AND countyfips = 0 GROUP BY year
)
SELECT b.year, {", ".join(f"CAST(b.{n} AS DOUBLE) AS demo_{n}_qx" for n, _, _ in _BANDS)},
       c.births AS demo_births_qx, c.deaths AS demo_deaths_qx, c.netmig AS demo_netmig_qx, c.hh AS demo_hh_qx,
       c.hu AS demo_hu_qx, c.poptot AS demo_poptot_qx, l.lf AS demo_lf_qx, l.cni16 AS demo_cni16_qx,
       CASE WHEN l.cni16 <> 0 THEN l.lf / l.cni16 END AS demo_lfpr_qx
FROM bands b LEFT JOIN comp c ON c.year = b.year LEFT JOIN lab l ON l.year = b.year"""

COMMUTING_DRIVERS_SQL = """
SELECT year,
       CAST(coalesce(sum(net_commute) FILTER (WHERE countyfips <> 0), 0) AS BIGINT) AS lehd_commute_qx,
       CASE WHEN sum(primary_jobs) FILTER (WHERE countyfips = 0) <> 0
            THEN CAST(sum(all_jobs) FILTER (WHERE countyfips = 0) AS DOUBLE)
                 / sum(primary_jobs) FILTER (WHERE countyfips = 0) END AS lehd_mjhr_qx
FROM workforce_flows
WHERE state_fips = '59'
GROUP BY year
HAVING count(net_commute) + count(primary_jobs) + count(all_jobs) > 0"""

SERIES_ID_GRID_SQL = """
SELECT c.county_fips, m.d AS fred_id_num, m.v AS var, 'LAUCN59' || c.county_fips || '000000000' || m.d || 'A' AS fred_series
FROM (SELECT DISTINCT county_fips FROM area_counties WHERE area_type = 'county') c,
     (VALUES ('3', 'ur'), ('4', 'unem'), ('5', 'empl')) m(d, v)"""

COUNTY_LABOUR_SERIES_SQL = f"""
WITH grid AS ({SERIES_ID_GRID_SQL})
SELECT g.county_fips, g.var, year(o.date) AS year, avg(o.value) AS value
FROM indicator_observations o JOIN grid g ON g.fred_series = o.series_id
WHERE o.source = 'laus' AND o.realtime_end = DATE '9999-12-31' AND year(o.date) >= 1990
GROUP BY 1, 2, 3"""

ANNUAL_INDICATOR_SERIES_SQL = """
SELECT source, series_id, make_date(year(date), 1, 1) AS date, count(value) AS n_obs,
       CASE WHEN count(value) >= CASE source WHEN 'macro' THEN 12 ELSE 4 END THEN avg(value) END AS value
FROM indicator_observations
WHERE source IN ('macro', 'vendor') AND realtime_end = DATE '9999-12-31'
GROUP BY source, series_id, year(date)"""


# One column per 1 January from 1990 through 2055, named yyyy-MM-dd.
_MATRIX_COLUMNS = ",\n       ".join(
    f"max(CASE WHEN date = DATE '{y}-01-01' THEN value END) AS \"{y}-01-01\"" for y in range(1990, 2056)
)

MACRO_INDICATOR_MATRIX_SQL = f"""
WITH annual AS ({ANNUAL_INDICATOR_SERIES_SQL}),
lab AS (
  SELECT DISTINCT series_id, coalesce(var, CASE WHEN ind IS NOT NULL THEN 'jobs_' || ind || '_us' END) AS var
  FROM series_labels
  WHERE series_id IS NOT NULL AND coalesce(var, CASE WHEN ind IS NOT NULL THEN 'jobs_' || ind || '_us' END) IS NOT NULL
)
SELECT a.source, a.series_id, l.var,
       {_MATRIX_COLUMNS}
FROM annual a JOIN lab l ON a.series_id = l.series_id
WHERE year(a.date) >= 1990
GROUP BY a.source, a.series_id, l.var"""


_SERIES_CTES = f"""annual AS ({ANNUAL_INDICATOR_SERIES_SQL}),
lab AS (
  SELECT DISTINCT series_id, coalesce(var, 'jobs_' || ind || '_us') AS var
  FROM series_labels WHERE series_id IS NOT NULL AND (var IS NOT NULL OR ind IS NOT NULL)
),
series AS (
  SELECT source || '_vars' AS file, a.series_id, l.var, year(a.date) AS year, a.value
  FROM annual a JOIN lab l ON a.series_id = l.series_id WHERE year(a.date) >= 1990
)"""

FORECAST_INPUT_FILES_SQL = f"""
WITH {_MATRIX_CTES}, {_SERIES_CTES}
SELECT area_type || '_jobs_est' AS file, CAST(NULL AS VARCHAR) AS series_id, var, CAST(y AS INTEGER) AS year, v AS value
FROM matrix UNPIVOT INCLUDE NULLS (v FOR y IN ({", ".join(f'"{y}"' for y in _YEARS)}))
WHERE area_type IN ('county', 'state', 'region')
UNION ALL
SELECT s.file, s.series_id, s.var, y.year, n.value
FROM (SELECT DISTINCT file, series_id, var FROM series) s
JOIN (SELECT DISTINCT file, year FROM series) y ON y.file = s.file
LEFT JOIN series n ON n.file = s.file AND n.series_id = s.series_id AND n.var = s.var AND n.year = y.year
UNION ALL
SELECT 'demo_vars', NULL, var, year, v
FROM ({DEMOGRAPHIC_DRIVERS_SQL}) UNPIVOT INCLUDE NULLS (v FOR var IN (COLUMNS(* EXCLUDE (year))))
UNION ALL
SELECT 'lehd_vars', NULL, u.var, year, CASE u.var WHEN 'lehd_commute_qx' THEN CAST(lehd_commute_qx AS DOUBLE) ELSE lehd_mjhr_qx END
FROM ({COMMUTING_DRIVERS_SQL}), (VALUES ('lehd_commute_qx'), ('lehd_mjhr_qx')) u(var)"""

FORECAST_REVISIONS_SQL = """
WITH rel AS (SELECT series_id, date, realtime_start AS vintage, value FROM indicator_observations WHERE source = 'vendor'),
     once AS (SELECT DISTINCT * FROM rel),
     linked AS (
       SELECT r.*, (SELECT max(p.vintage) FROM once p WHERE p.series_id = r.series_id AND p.date = r.date AND p.vintage < r.vintage) AS prior_vintage
       FROM rel r)
SELECT l.series_id, l.date, l.vintage, l.value, l.prior_vintage, p.value AS prior_value, l.value - p.value AS revision,
       CASE WHEN p.value <> 0 THEN (l.value - p.value) / p.value END AS revision_rate,
       l.vintage = (SELECT max(vintage) FROM once m WHERE m.series_id = l.series_id AND m.date = l.date) AS latest
FROM linked l LEFT JOIN once p ON p.series_id = l.series_id AND p.date = l.date AND p.vintage = l.prior_vintage"""
