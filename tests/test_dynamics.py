"""Hand-computed cases: revisions, job flows, employers behind cells, linked releases, strict pivots, CSV layouts."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from jobcells.operators import disclosure, dynamics, forecast, frames, payroll
from jobcells.sources import files, ingest

QUARTERS = (
    "UI_ACCT_NUM string, RUN string, YEAR int, Quarter int, received_at timestamp, M1EMP double, M2EMP double, M3EMP double, TOTAL_WAGES double"
)


def landed(account, month, jobs, wages=10.0, quarter=1):
    day = datetime.datetime(2024, month, 15, tzinfo=datetime.timezone.utc)
    return (account, "1", 2023, quarter, day, jobs, jobs, jobs, wages)


def test_corrections_change_their_month_and_later_ones(spark):
    first = [landed("a", 5, 10.0), landed("b", 5, 20.0), landed("b", 7, None, None), landed("c", 7, 5.0), landed("x", 5, 9.0, quarter=5)]
    later = [landed("a", 9, 12.5), landed("c", 9, 0.0)]

    def history(rows):
        found = dynamics.revision_history(spark.createDataFrame(rows, QUARTERS)).collect()
        return {r.as_of.month: (r.establishments, r.jobs, r.wages, r.job_share) for r in found}

    before = history(first)
    assert before == {5: (2, 30.0, 20.0, 2.0), 7: (3, 15.0, 20.0, 1.0)}
    after = history([*first, *later])
    assert {m: after[m][:3] for m in (5, 7)} == {m: before[m][:3] for m in (5, 7)}
    assert after[9] == (3, 12.5, 20.0, 1.0)
    mixed = [*first, *later, *first[:3]]
    random.Random(1).shuffle(mixed)
    assert history(mixed) == after
    assert history([landed("a", 5, 1.1), landed("a", 6, 0.0)])[5][3] is None


LISTING = "year int, seasid string, county_fips string, sector_code string, own_code string, avg_emp_annual double"


def test_flows_add_up_and_moves_within_an_area_count_as_nothing(spark):
    rows = [
        (2020, "stays", "001", "11", "5", 10.0), (2021, "stays", "001", "11", "5", 14.0),
        (2020, "moves", "001", "11", "5", 7.0), (2021, "moves", "003", "11", "5", 7.0),
        (2020, "shuts", "001", "11", "5", 3.0), (2021, "opens", "003", "11", "5", 2.0), (2021, "opens", "003", "11", "5", None),
        (2021, "public", "001", "11", "1", 50.0), (2023, "gap", "001", "11", "5", 1.0),
    ]
    areas = [(c, kind, name) for c in ("001", "003") for kind, name in (("county", c), ("state", "s"))]
    found = dynamics.job_flows(spark.createDataFrame(rows, LISTING), spark.createDataFrame(areas, "county_fips string, area_type string, area_id string"))
    found = {(r.year, r.area_id): r for r in found.collect()}
    assert set(found) == {(2021, "s"), (2021, "001"), (2021, "003")}
    flows = lambda r: (r.jobs, r.opened, r.closed, r.expanded, r.contracted, r.units_opened, r.units_closed)
    assert flows(found[2021, "s"]) == (23.0, 2.0, 3.0, 4.0, 0.0, 1, 1)
    assert flows(found[2021, "001"]) == (14.0, 0.0, 10.0, 4.0, 0.0, 0, 2)
    assert flows(found[2021, "003"]) == (9.0, 9.0, 0.0, 0.0, 0.0, 2, 0)


def test_cells_sensitive_by_employer_alone(spark):
    def quarter(account, unit, ein, jobs, sector):
        return (account, unit, 2023, "001", ein, sector, jobs, jobs, jobs)

    one_chain = [quarter("a", str(i), "chain", 10.0, "44-45") for i in range(5)]
    accounts = [quarter(f"b{i}", "1", None, 10.0, "11") for i in range(5)]
    one_account = [quarter("c", str(i), None, 10.0, "21") for i in range(5)]
    small = [quarter("d", str(i), "small", 10.0, "22") for i in range(3)]
    columns = "UI_ACCT_NUM string, RUN string, YEAR int, CNTY string, EIN string, sector_code string, M1EMP double, M2EMP double, M3EMP double"
    areas = spark.createDataFrame([("001", "county", "59001")], "county_fips string, area_type string, area_id string")
    found = disclosure.hidden_by_employer(spark.createDataFrame(one_chain + accounts + one_account + small, columns), areas)
    found = {r.sector_code: (r.jobs, r.establishments, r.largest_establishment, r.employers, r.largest_employer) for r in found.collect()}
    assert found == {s: (12.5, 5, 2.5, 1, 12.5) for s in ("44-45", "21")}


def test_a_null_figure_is_still_the_prior_release(spark):
    day = datetime.date
    rows = [("s", day(2030, 1, 1), day(2024, m, 1), v) for m, v in ((1, 100.0), (3, None), (6, 101.0), (6, 101.0))]
    found = forecast.forecast_revisions(spark.createDataFrame(rows, "series_id string, date date, realtime_start date, value double")).collect()
    found = sorted((r.vintage.month, r.prior_vintage and r.prior_vintage.month, r.prior_value, r.revision, r.latest) for r in found)
    assert found == [(1, None, None, None, False), (3, 1, 100.0, None, False), (6, 3, None, None, True), (6, 3, None, None, True)]


def test_a_second_value_for_one_cell_is_refused(spark):
    rows = spark.createDataFrame([("a", 1, 2.0), ("a", 2, None), ("b", 1, 3.0)], "id string, year int, value double")
    wide = frames.to_wide(rows, ["id"], "year", "value", [1, 2])
    assert sorted(map(tuple, wide.collect())) == [("a", 2.0, None), ("b", 3.0, None)]
    with pytest.raises(Exception, match="several values"):
        frames.to_wide(rows.union(rows.where("value is null")), ["id"], "year", "value", [1, 2]).collect()


LAYOUT = [("code", "Text"), ("note", "Memo"), ("day", "Date"), ("jobs", "Numeric")]


def write_lines(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_files_take_names_and_types_from_the_layout(spark, scratch_dir):
    layout = spark.createDataFrame(LAYOUT, "field_name string, data_type string")
    write_lines(scratch_dir, "a.csv", 'x,y,z,w\n001, wide ,2024-01-02,1.5\nNA,"two\nlines, ""quoted""",2024-01-03,2\n')
    write_lines(scratch_dir, "b.csv", 'Code,Other,Date,Count\n31-33,"",2024-01-04,3\n')
    loaded = ingest.load_public_payroll_files(spark, f"{scratch_dir}/*.csv", layout, f"{scratch_dir}/table")
    day = lambda d: datetime.date(2024, 1, d)
    assert sorted(map(tuple, loaded.collect())) == [
        ("001", " wide ", day(2), 1.5), ("31-33", "", day(4), 3.0), ("NA", 'two\nlines, "quoted"', day(3), 2.0)
    ]
    for wrong in ("a,b,c\n1,2,2024-01-01\n", "a,b,c,d,e\n1,2,2024-01-01,4,5\n"):
        write_lines(scratch_dir, "wrong.csv", wrong)
        with pytest.raises(Exception, match="MALFORMED|Malformed|FAILFAST"):
            files.scan_csv_with_layout(spark, f"{scratch_dir}/wrong.csv", layout).collect()


def test_releases_name_their_industry_code_by_edition(spark):
    old = spark.createDataFrame([("59", "00", 5), ("59", "00", 5)], "ST string, NAICS2002_CODE string, NESTAB long")
    new = spark.createDataFrame([("D", "31-33", 7, "59")], "NESTAB_F string, NAICS2017_CODE string, NESTAB long, ST string")
    found = ingest.stack_vintages({2018: new, 2003: old})
    assert found.columns == ["vintage", "st", "naics", "nestab", "nestab_f"]
    assert sorted(map(tuple, found.collect())) == [(2003, "59", "00", 5, None)] * 2 + [(2018, "59", "31-33", 7, "D")]
    for wrong in (old.drop("NAICS2002_CODE"), old.selectExpr("*", "ST as NAICS2007_CODE")):
        with pytest.raises(ValueError, match="industry code"):
            ingest.stack_vintages({2003: wrong})


def test_flows_of_more_rows_are_worked_out_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(payroll, "TASK_ROWS", 1)
    listing = spark.createDataFrame([(2020 + i % 2, f"e{i}", "001", "11", "5", 1.0) for i in range(23)], LISTING)
    areas = spark.createDataFrame([("001", "state", "s")], "county_fips string, area_type string, area_id string")
    assert ", 23), REPARTITION_BY_NUM" in dynamics.job_flows(listing, areas)._jdf.queryExecution().executedPlan().toString()
