"""Reference SQL (DuckDB dialect) for the streaming jobs' final state; used by the tests only."""

from jobcells.plans.estimates_sql import _LISTING_CTES
from jobcells.plans.quality_sql import QUARANTINE_BAD_QUARTERS_SQL

STREAMING_ESTABLISHMENT_YEARS_SQL = f"""WITH {_LISTING_CTES}
SELECT year, seasid, naics6_code, own_code, county_fips, avg_emp_annual, tot_wages_annual, tax_wages_annual
FROM quarterly"""

STREAMING_PAYROLL_CELLS_SQL = f"WITH {_LISTING_CTES} SELECT * FROM area_cells WHERE year >= 2013"

STREAMING_QUARANTINE_QUARTERS_SQL = QUARANTINE_BAD_QUARTERS_SQL
