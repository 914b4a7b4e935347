"""Physical plan checks: dimensions broadcast, filters pushed to the scan, no Python in the hot path."""

from __future__ import annotations

from jobcells.operators import payroll
from jobcells.plans import estimates
from jobcells.sources.tables import Landed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sector_cells_broadcast_dimensions_and_push_filters(spark, small_dir):
    text = plan_text(estimates.payroll_jobs_by_area_sector(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PushedFilters" in text and "Quarter" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_quarterly_records_combine_map_side_before_each_shuffle(spark, small_dir):
    t = Landed(spark, small_dir)
    current = payroll.current_quarter_versions(t.establishment_quarters, columns=payroll.ANNUAL_INPUT_COLUMNS)
    text = plan_text(payroll.annualize_quarters(current))
    assert text.count("Exchange hashpartitioning") == 2
    assert "partial_max_by" in text and "partial_sum" in text
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "LATITUDE" not in scan and "EIN" not in scan


def test_copartitioned_roll_up_shuffles_raw_records_once(spark, small_dir):
    t = Landed(spark, small_dir)
    current = payroll.current_quarter_versions(t.establishment_quarters, copartition=True)
    assert plan_text(payroll.annualize_quarters(current)).count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = estimates.payroll_jobs_by_area_sector(spark, small_dir)
    text = plan_text(df)
    scan = [line for line in text.splitlines() if "establishment_quarters" in line and "ReadSchema" in line]
    assert scan and "LGLNM" not in scan[0] and "LATITUDE" not in scan[0]


def test_distinct_establishments_sketch_counties_before_areas(spark, small_dir):
    from jobcells.plans import quality

    text = plan_text(quality.approx_distinct_establishments(spark, small_dir))
    # Raw records feed one partial sketch per (year, county); only sketches meet the area bridge.
    assert "partial_hll_sketch_agg" in text and "partial_hll_union_agg" in text
    join = text.index("BroadcastHashJoin")
    assert text.index("hll_sketch_agg", join) > join
    assert "SortMergeJoin" not in text
