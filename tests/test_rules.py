"""Hand-computed cases for the rules most easily misread: rounding, annualizing, growth,
nowcast, combining sources, suppression, age bands, interpolation and code parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobcells.functions.columns import government_code, half_even_count, parse_withheld_number
from jobcells.operators import agriculture, disclosure, forecast, payroll, proprietors
from jobcells.sources.tables import ESTABLISHMENT_QUARTERS


def quarter_rows(spark, rows):
    """Quarterly records; each row gives (quarter, m1, m2, m3, wages) for one establishment."""
    ts = dt.datetime(2020, 1, 1)
    full = [
        ("e1", "0000000001", "00001", "Name", None, "1 Main St", None, "Town", "QX", "80000", "111110", "5", "001",
         2019, q, None, None, m1, m2, m3, w, None, ts + dt.timedelta(days=q))
        for q, m1, m2, m3, w in rows
    ]
    return spark.createDataFrame(full, ESTABLISHMENT_QUARTERS)


def test_annual_average_counts_missing_quarters_as_zero(spark):
    est = payroll.annualize_quarters(quarter_rows(spark, [(1, 10.0, 20.0, 30.0, 1.0), (2, 30.0, 30.0, 30.0, 1.0)]))
    assert est.first()["avg_emp_annual"] == pytest.approx(12.5)


def test_null_month_drops_jobs_but_not_wages(spark):
    est = payroll.annualize_quarters(quarter_rows(spark, [(1, 10.0, None, 30.0, 100.0), (2, 4.0, 4.0, 4.0, 50.0)]))
    row = est.first()
    assert row["avg_emp_annual"] == pytest.approx(1.0)
    assert row["tot_wages_annual"] == pytest.approx(150.0)


def test_latest_received_row_wins(spark):
    rows = quarter_rows(spark, [(1, 10.0, 10.0, 10.0, 1.0)])
    later = rows.withColumn("M1EMP", F.lit(40.0)).withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 30 DAYS"))
    current = payroll.current_quarter_versions(rows.unionByName(later).unionByName(rows))
    assert [r["M1EMP"] for r in current.collect()] == [40.0]


def test_rounding_is_half_to_even_with_tolerance(spark):
    df = spark.createDataFrame([(x,) for x in [12.5, 13.5, 2.7, 12.4999999999, 13.50000001, -0.5, 0.49]], "x double")
    got = [r[0] for r in df.select(half_even_count("x")).collect()]
    assert got == [12, 14, 3, 12, 14, 0, 0]


def test_government_codes(spark):
    df = spark.createDataFrame([("3", lvl) for lvl in (1, 2, 3, 6)], "own string, lvl int")
    assert [r[0] for r in df.select(government_code("own", "lvl")).collect()] == ["1001", "03", "033", "033333"]


def test_growth_uses_previous_row_even_across_a_gap(spark):
    cells = spark.createDataFrame(
        [(y, 1, "county", "59001", "10", ws) for y, ws in [(2019, 100), (2020, 0), (2021, 50), (2023, 75)]],
        "year int, lvl int, area_type string, area_id string, naics string, employment long",
    )
    got = [r["ws_change"] for r in proprietors.growth_rate(cells).orderBy("year").collect()]
    assert got == [0.0, -1.0, 0.0, 0.5]


CELL_SCHEMA = "year int, area_type string, area_id string, lvl int, naics string, prop long, inc long, f_prop long, f_inc long"


def test_nowcast_scales_by_payroll_growth_and_rebuilds_total(spark):
    props = spark.createDataFrame(
        [(2023, "state", "59000", 2, "23", 5139, 100, 1, 0), (2023, "state", "59000", 0, "10", 9999, 999, 0, 0),
         (2023, "state", "59000", 2, "44-45", 10, None, 0, 0)],
        CELL_SCHEMA,
    )
    area = spark.createDataFrame(
        [(2023, 2, "state", "59000", "23", 18197), (2024, 2, "state", "59000", "23", 17539)],
        "year int, lvl int, area_type string, area_id string, naics string, employment long",
    )
    out = {(r["year"], r["naics"]): r for r in proprietors.nowcast_proprietors(props, proprietors.growth_rate(area)).collect()}
    assert out[(2024, "23")]["prop"] == pytest.approx(4953.174754, abs=1e-6)
    assert out[(2024, "44-45")]["prop"] == pytest.approx(10.0)
    assert out[(2024, "10")]["prop"] == pytest.approx(4953.174754 + 10.0, abs=1e-6)
    assert out[(2024, "10")]["f_prop"] is None
    assert out[(2023, "10")]["prop"] == 9999.0


def test_combine_keeps_either_side_and_drops_empty_proprietor_cells(spark):
    area = spark.createDataFrame(
        [(2020, 2, "county", "59001", "23", 10, 5.0, 3, 2)],
        "year int, lvl int, area_type string, area_id string, naics string, employment long, wages double, "
        "largest_firm long, total_firms long",
    )
    props = spark.createDataFrame(
        [(2020, "county", "59001", 2, "42", 3.0, 1.0, None, None), (2020, "county", "59001", 2, "51", 0.0, 0.0, None, None)],
        "year int, area_type string, area_id string, lvl int, naics string, prop double, inc double, f_prop long, f_inc long",
    )
    out = {r["naics"]: r for r in proprietors.combine_job_sources(area, props).collect()}
    assert set(out) == {"23", "42"}
    assert out["23"]["jobs"] == 10.0 and out["42"]["jobs"] == 3.0 and out["42"]["firms"] == 3.0


def flag_cells(spark, rows):
    """Disclosure cells: (ind_code, jobs, largest_firm, firms, published)."""
    return spark.createDataFrame(
        [(2020, "county", "59001", 2, c, "5", j, float(f), lf, p) for c, j, lf, f, p in rows],
        "year int, area_type string, area_id string, ind_lvl int, ind_code string, own_code string, jobs double, "
        "firms double, largest_firm long, published double",
    )


def test_primary_flag_rules(spark):
    cells = flag_cells(spark, [("a", 100.0, 80, 9, 0.0), ("b", 100.0, 79, 4, 0.0), ("c", 100.0, 40, 3, 0.0),
                               ("d", 100.0, 1, 2, 99.0), ("e", 100.0, 1, 2, 98.0), ("f", 100.0, 1, 2, None),
                               ("g", 0.0, 5, 9, 50.0), ("h", 0.0, 0, 9, 50.0)])
    got = {r["ind_code"]: r["primary_flag"] for r in disclosure.primary_flag(cells).collect()}
    # g: 5 / 0 is infinite, so dominant; h: 0 / 0 is unknown, which masks
    assert got == {"a": True, "b": False, "c": True, "d": False, "e": True, "f": True, "g": True, "h": True}
    kept = {r["ind_code"]: r["primary_flag"] for r in disclosure.primary_flag(cells, on_unknown="propagate").collect()}
    assert kept["f"] is None


def test_complementary_cell_is_smallest_unflagged(spark):
    # With unknown flags kept as null, the null-jobs cell d is neither primary nor chosen (nulls rank last).
    cells = flag_cells(spark, [("a", 100.0, 90, 9, 0.0), ("c", 20.0, 1, 9, 20.0), ("b", 20.0, 1, 9, 20.0),
                               ("d", None, 1, 9, None)])
    flagged = disclosure.complementary_flag(disclosure.primary_flag(cells, on_unknown="propagate"))
    got = {r["ind_code"]: r["complementary_flag"] for r in flagged.collect()}
    assert got == {"a": False, "b": True, "c": False, "d": False}


def test_two_primaries_need_no_complement(spark):
    cells = flag_cells(spark, [("a", 100.0, 90, 9, None), ("b", 100.0, 90, 9, None), ("c", 20.0, 1, 9, 20.0)])
    flagged = disclosure.complementary_flag(disclosure.primary_flag(cells))
    assert not any(r["complementary_flag"] for r in flagged.collect())


def test_masked_cells_lose_jobs(spark):
    cells = flag_cells(spark, [("a", 100.0, 90, 9, None), ("b", 20.0, 1, 9, 20.0), ("c", 30.0, 1, 9, 30.0)])
    out = disclosure.apply_suppression(disclosure.complementary_flag(disclosure.primary_flag(cells)))
    got = {r["ind_code"]: r["final_jobs"] for r in out.collect()}
    assert got == {"a": None, "b": None, "c": 30.0}


def test_published_drift_keys_cells_as_the_public_table_does(spark):
    from jobcells.operators import quality

    combined = spark.createDataFrame(
        [
            (2020, 0, "county", "59001", "10", 100),  # all-industry total, ownership 0
            (2020, 2, "county", "59001", "02", 40),  # state government cell, public under industry 10
            (2020, 2, "county", "59001", "23", 30),  # private sector with a public figure of 0
            (2020, 2, "county", "59001", "44", 5),  # private sector with no public figure
            (2020, 3, "county", "59001", "236", 9),  # level 3 is out of scope
            (2020, 2, "region", "R01", "23", 30),  # regions have no public figures
        ],
        "year int, lvl int, area_type string, area_id string, naics string, ws long",
    )
    published = spark.createDataFrame(
        [
            ("59001", "0", "10", 2020, 100.5),
            ("59001", "2", "10", 2020, 38.0),
            ("59001", "5", "23", 2020, 0.0),
            ("59001", "5", "72", 2020, 7.0),  # published only
            ("59001", "5", "72", 1999, 7.0),  # a year without estimates
        ],
        "area_fips string, own_code string, industry_code string, year int, annual_avg_emplvl double",
    )
    rows = {
        (r.own_code, r.industry_code): (r.payroll_jobs, r.published, r.diff, r.rel_diff, r.drifted, r.in_estimates, r.in_published)
        for r in quality.published_drift(combined, published).collect()
    }
    assert rows == {
        ("0", "10"): (100.0, 100.5, -0.5, -0.5 / 100.5, False, True, True),
        ("2", "10"): (40.0, 38.0, 2.0, 2.0 / 38.0, True, True, True),
        ("5", "23"): (30.0, 0.0, 30.0, None, True, True, True),
        ("5", "44"): (5.0, None, None, None, None, True, False),
        ("5", "72"): (None, 7.0, None, None, None, False, True),
    }


def test_iterative_suppression_protects_county_margins(spark, scratch_dir):
    # County 59001 has one masked cell in industry 'x'; its region total is public, so the
    # smallest other member county cell of 'x' must be masked too.
    rows = [
        (2020, "county", "59001", 2, "x", "5", 10.0, 9.0, 9, None, True, False, True, None),
        (2020, "county", "59001", 2, "y", "5", 50.0, 9.0, 1, None, False, False, False, 50.0),
        (2020, "county", "59003", 2, "x", "5", 40.0, 9.0, 1, None, False, False, False, 40.0),
        (2020, "county", "59003", 2, "y", "5", 60.0, 9.0, 1, None, False, False, False, 60.0),
        (2020, "region", "R01", 2, "x", "5", 50.0, 9.0, 9, None, False, False, False, 50.0),
    ]
    flags = spark.createDataFrame(rows, (
        "year int, area_type string, area_id string, ind_lvl int, ind_code string, own_code string, jobs double, "
        "firms double, largest_firm long, published double, primary_flag boolean, complementary_flag boolean, "
        "final_flag boolean, final_jobs double"))
    membership = spark.createDataFrame(
        [("001", "county", "59001"), ("003", "county", "59003"), ("001", "region", "R01"), ("003", "region", "R01")],
        "county_fips string, area_type string, area_id string",
    )
    counter = iter(range(100))

    def keep(df):
        path = f"{scratch_dir}/round_{next(counter)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    out = {(r["area_id"], r["ind_code"]): r for r in disclosure.iterative_suppression(flags, membership, keep).collect()}
    assert out[("59001", "x")]["mask_round"] == 0
    assert out[("59001", "y")]["masked"] and out[("59001", "y")]["mask_round"] == 1
    assert out[("59003", "x")]["masked"] and out[("59003", "x")]["mask_round"] == 1
    assert out[("59003", "y")]["masked"] and out[("59003", "y")]["mask_round"] == 2
    assert not out[("R01", "x")]["masked"]


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in (3, 4, 83, 84, 90)], "age int")
    got = [r[0] for r in df.select(forecast.age_band(F.col("age"))).collect()]
    assert got == ["pop04", "pop419", "pop7484", "pop84", "pop84"]


def test_interpolate_then_fill(spark):
    series = spark.createDataFrame([("001", 2002, 10.0), ("001", 2007, 20.0)], "county_code string, year int, workers double")
    panel = agriculture.annual_panel(series, "workers", (2001, 2008))
    filled = agriculture.fill_down_up(agriculture.in_years(agriculture.interpolate_linear(panel, "workers"), (2001, 2008)), "workers")
    assert [r["workers"] for r in filled.orderBy("year").collect()] == pytest.approx([10, 10, 12, 14, 16, 18, 20, 20])


def test_interpolation_leaves_long_gaps_and_ends_empty(spark):
    series = spark.createDataFrame([("001", 2002, 10.0), ("001", 2030, 20.0)], "county_code string, year int, workers double")
    panel = agriculture.annual_panel(series, "workers", (2001, 2005))
    got = agriculture.in_years(agriculture.interpolate_linear(panel, "workers"), (2001, 2005)).orderBy("year").collect()
    assert [r["workers"] for r in got] == [None, 10.0, None, None, None]


def test_parse_withheld_number(spark):
    df = spark.createDataFrame([(v,) for v in ["1,234", "(D)", "12", " 7 ", "abc", None, "1,234.5"]], "v string")
    got = [r[0] for r in df.select(parse_withheld_number("v")).collect()]
    assert got == [1234.0, None, 12.0, 7.0, None, None, 1234.5]


def test_series_id_grid(spark):
    membership = spark.createDataFrame([("001", "county", "59001")], "county_fips string, area_type string, area_id string")
    got = {r["fred_id_num"]: (r["var"], r["fred_series"]) for r in forecast.series_id_grid(membership).collect()}
    assert got["3"] == ("ur", "LAUCN590010000000003A")
    assert set(got) == {"3", "4", "5"}


def test_trade_transport_utilities_composite(spark):
    cols = "year int, lvl int, area_type string, area_id string, naics string, ws long, incws double, largest_firm long, " \
           "firmws long, prop double, incp double, jobs double, inc double, firms double, f_prop long, f_inc long"
    rows = [(2020, 2, "state", "59000", n, 0, 0.0, 0, 0, 0.0, 0.0, float(j), 0.0, 0.0, None, None)
            for n, j in [("42", 1), ("44-45", 2), ("48-49", 3), ("22", 4)]]
    labels = spark.createDataFrame(
        [(None, None, n, "5", ind, 1, None) for n, ind in [("42", "tradewh"), ("44-45", "traderet"), ("48-49", "transware"), ("22", "util")]],
        "series_id string, var string, naics string, own_code string, ind string, ind_sort int, description string",
    )
    matrix = forecast.forecast_jobs_matrix(spark.createDataFrame(rows, cols), labels)
    got = {r["var"]: r["2020"] for r in matrix.collect() if r["var"].startswith("jobs_")}
    assert got["jobs_ttu_qx"] == 10.0 and got["jobs_util_qx"] == 4.0


def test_flag_counts_skip_nulls(spark):
    rows = spark.createDataFrame(
        [(2020, f"00{i}", "23", 2, 1, 1, flag, None) for i, flag in enumerate([None, "D", "S"], start=1)],
        "year int, county_fips string, naics string, lvl int, prop long, inc long, f_prop string, f_inc string",
    )
    membership = spark.createDataFrame([(f"00{i}", "state", "59000") for i in (1, 2, 3)], "county_fips string, area_type string, area_id string")
    out = proprietors.nonemployer_area_rollup(rows, membership).first()
    assert out["f_prop"] == 2 and out["prop"] == 3


def test_digests_keep_establishments_apart_that_differ_in_name_only(spark):
    from jobcells.operators import payroll
    from jobcells.sources.tables import ESTABLISHMENT_QUARTERS, LEGACY_ESTABLISHMENTS

    row = dict.fromkeys(LEGACY_ESTABLISHMENTS.fieldNames()) | {"year": 2000, "equisesakey": "1", "own_code": "5", "avg_emp": 2.0}
    rows = [tuple((row | {"lglname": name}).values()) for name in ("One", "Two", "Two")]
    eras = spark.createDataFrame([], ESTABLISHMENT_QUARTERS), spark.createDataFrame(rows, LEGACY_ESTABLISHMENTS)
    quarters, legacy = payroll.digest_names(*eras)
    listing = payroll.stack_establishment_eras(payroll.annualize_quarters(quarters), payroll.legacy_establishment_years(legacy))
    assert [r.avg_emp_annual for r in listing.collect()] == [2.0, 2.0]
    assert dict(listing.dtypes)["lglname"] == "bigint"
