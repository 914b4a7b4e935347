"""Regional analysis on small rows worked out by hand."""

from __future__ import annotations

import datetime

from jobcells.operators import forecast, monthly, national, payroll, placement, proprietors
from jobcells.sources.tables import ESTABLISHMENT_QUARTERS, INDUSTRY_TREE

LISTING = "year int, county_fips string, own_code string, naics6_code string, avg_emp_annual double"
CELLS = "year int, lvl int, area_type string, area_id string, naics string, employment long, wages double"


def industry_tree(spark, *codes):
    rows = [(2022, code, code[:5], code[:4], code[:3], code[:2], "1011", None) for code in codes]
    return spark.createDataFrame(rows, INDUSTRY_TREE)


def county_areas(spark, *counties):
    return spark.createDataFrame([(c, "county", f"59{c}") for c in counties], "county_fips string, area_type string, area_id string")


def quarter_rows(spark, *rows):
    """Quarterly records from (year, quarter, county, months, landing day)."""
    full = []
    for year, quarter, county, months, day in rows:
        row = dict.fromkeys(ESTABLISHMENT_QUARTERS.fieldNames())
        row |= {"UI_ACCT_NUM": "1", "RUN": "1", "naics": "111110", "OWN_CODE": "5", "CNTY": county, "YEAR": year, "Quarter": quarter}
        row |= dict(zip(("M1EMP", "M2EMP", "M3EMP"), months)) | {"received_at": datetime.datetime(2024, 1, day)}
        full.append(tuple(row.values()))
    return spark.createDataFrame(full, ESTABLISHMENT_QUARTERS)


def jobs_by_month(spark, quarters):
    areas = county_areas(spark, "001", "003")
    out = monthly.monthly_payroll_jobs(quarters, industry_tree(spark, "111110"), areas, [2022])
    return {(r.month.year, r.month.month, r.area_id): (r.establishments, r.jobs, r.filled_jobs) for r in out.collect()}


def test_months_between_two_values_lie_on_a_line_and_keep_the_last_county(spark):
    quarters = quarter_rows(
        spark, (2022, 1, "001", (None, 4.0, 10.0), 1), (2022, 2, "001", (90.0, 90.0, 90.0), 1), (2022, 2, "003", (None, None, 16.0), 2),
        (2022, 4, "003", (22.0, None, None), 1), (2022, 4, "003", (22.0, None, None), 1),
    )
    got = jobs_by_month(spark, quarters)
    assert got == {
        (2022, 2, "59001"): (1, 4.0, 0.0), (2022, 3, "59001"): (1, 10.0, 0.0),
        (2022, 4, "59003"): (1, 12.0, 12.0), (2022, 5, "59003"): (1, 14.0, 14.0), (2022, 6, "59003"): (1, 16.0, 0.0),
        (2022, 7, "59003"): (1, 17.5, 17.5), (2022, 8, "59003"): (1, 19.0, 19.0), (2022, 9, "59003"): (1, 20.5, 20.5),
        (2022, 10, "59003"): (1, 22.0, 0.0),
    }


def test_gaps_of_24_months_are_filled_and_longer_ones_are_not(spark):
    first = (2020, 1, "001", (1.0, 1.0, 1.0), 1)
    filled = jobs_by_month(spark, quarter_rows(spark, first, (2022, 2, "001", (1.0, None, None), 1)))
    assert len(filled) == 3 + 24 + 1
    open_gap = jobs_by_month(spark, quarter_rows(spark, first, (2022, 2, "001", (None, 1.0, None), 1)))
    assert len(open_gap) == 3 + 1


def test_more_records_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(payroll, "TASK_ROWS", 1)
    quarters = quarter_rows(spark, *[(2000 + i // 4, i % 4 + 1, "001", (1.0, 1.0, 1.0), 1) for i in range(23)])
    plan = monthly.establishment_months(quarters)._jdf.queryExecution().executedPlan().toString()
    assert ", 23), REPARTITION_BY_NUM" in plan and plan.count("Exchange hashpartitioning") == 2


def test_unplaced_jobs_follow_the_placed_ones_and_none_are_lost(spark):
    rows = [
        (2022, "001", "5", "111110", 30.0), (2022, "003", "5", "111110", 10.0), (2022, "003", "5", "221110", 10.0),
        (2022, "001", "1", "999999", 5.0),
        (2022, None, "5", "111110", 8.0),  # a known industry: 6 and 2
        (2022, "003", "5", None, 4.0),  # a known county: 2 and 2
        (2022, "900", "5", "999999", 5.0),  # neither: 3, 1 and 1
        (2022, "900", "3", "111110", 7.0),  # an industry without placed jobs
        (2022, "900", "2", "111110", None),
    ]
    tree = industry_tree(spark, "111110", "221110")
    out = placement.allocate_unplaced_jobs(spark.createDataFrame(rows, LISTING), tree, county_areas(spark, "001", "003"), [2022])
    got = {(r.county_fips, r.naics): (r.placed, round(r.allocated, 9)) for r in out.collect()}
    assert got == {
        ("001", "11"): (30.0, 9.0), ("003", "11"): (10.0, 5.0), ("003", "22"): (10.0, 3.0), ("001", "01"): (5.0, 0.0), (None, "03"): (0.0, 7.0),
    }


def test_backtest_compares_the_nowcast_with_no_growth(spark):
    cells = spark.createDataFrame(
        [(2020, "county", "59001", 2, "11", 100, 1, 0, 0), (2021, "county", "59001", 2, "11", 105, 1, 0, 0), (2021, None, None, 2, "22", 3, 1, 0, 0)],
        "year int, area_type string, area_id string, lvl int, naics string, prop long, inc long, f_prop long, f_inc long",
    )
    growth = spark.createDataFrame([(2021, "county", "59001", "11", 0.1)], "year int, area_type string, area_id string, naics string, ws_change double")
    got = {(r.year, r.naics): (r.nowcast, r.actual, r.unchanged, r.error, r.error_unchanged) for r in proprietors.nowcast_backtest(cells, growth).collect()}
    assert set(got) == {(2021, "11"), (2021, "10"), (2021, "22")}
    assert [round(x, 9) for x in got[2021, "11"]] == [110.0, 105.0, 100.0, 5.0, -5.0]
    assert got[2021, "22"] == (None, 3.0, None, None, None)


def test_base_jobs_exceed_the_national_mix(spark):
    cells = spark.createDataFrame(
        [(2022, 2, "county", "59001", "11", 30, 300.0), (2022, 2, "county", "59001", "22", 70, None), (2022, 2, "county", "59001", "01", 9, 1.0)], CELLS
    )
    nation = spark.createDataFrame([(2022, "11", 20.0), (2022, "22", 80.0), (2022, "01", 50.0)], "year int, naics string, national double")
    out = national.base_industry_jobs(cells, nation, industry_tree(spark, "111110", "221110"))
    got = {r.naics: (round(r.location_quotient, 9), r.base_jobs, r.base_wages) for r in out.collect()}
    assert got == {"11": (1.5, 10.0, 100.0), "22": (0.875, 0.0, None)}


def test_areas_keep_their_share_of_national_jobs(spark):
    cells = spark.createDataFrame(
        [(2, "county", "59001", "11", 50.0), (2, "county", "59001", "99", 7.0)], "lvl int, area_type string, area_id string, naics string, jobs double"
    )
    nation = spark.createDataFrame([(2024, "11", 200.0), (2025, "11", 220.0)], "year int, naics string, national double")
    out = national.baseline_projection(cells, nation, 2024, [2025, 2026])
    got = {(r.year, r.naics): round(r.jobs, 9) for r in out.collect()}
    assert got == {(2025, "11"): 55.0, (2025, "99"): 7.0, (2025, "10"): 62.0, (2026, "11"): 50.0, (2026, "99"): 7.0, (2026, "10"): 57.0}


def test_area_rates_come_from_summed_counts(spark):
    series = [("001", "unem", 10.0), ("001", "empl", 90.0), ("003", "unem", 10.0), ("003", "empl", 290.0), ("005", "unem", 99.0), ("003", "ur", 77.0)]
    counties = spark.createDataFrame([(c, v, 2020, x) for c, v, x in series], "county_fips string, var string, year int, value double")
    areas = spark.createDataFrame([(c, "region", "R01") for c in ("001", "003", "005")], "county_fips string, area_type string, area_id string")
    rows = [tuple(r) for r in forecast.area_labour_rates(counties, areas).collect()]
    assert rows == [("region", "R01", 2020, 2, 20.0, 380.0, 5.0)]
