"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same_rows, duckdb_result

JOBS = {
    "estimates": [
        "clean_establishment_quarters", "payroll_jobs_by_area_sector", "establishment_years", "county_cells",
        "wage_salary_estimates", "growth_rate", "level_totals", "duplicate_cell_keys", "proprietor_county_cells",
        "proprietor_area_cells", "nowcast_proprietors", "combined_job_estimates", "region_rollup",
        "suppression_flags", "release_jobs", "suppressed_totals", "margin_disclosure_check",
        "compare_vintages", "nowcast_proprietors_to_latest", "published_cell_drift",
        "quarter_revision_history", "job_creation_and_loss", "employer_disclosure_audit",
    ],
    "forecast": [
        "forecast_jobs_matrix", "export_by_area_level", "demographic_drivers", "commuting_drivers",
        "series_id_grid", "county_labour_series", "annual_indicator_series", "macro_indicator_matrix",
        "forecast_input_files", "forecast_revisions",
    ],
    "agriculture": [
        "farm_operators", "farm_workers", "parse_withheld_number", "complete_panel", "interpolate_linear",
        "fill_down_up", "farm_employment", "add_farm_jobs",
    ],
    "loading": [
        "ingest_establishment_quarters", "ingest_legacy_establishments", "ingest_farm_census",
        "ingest_nonemployer_vintages", "ingest_indicator_releases", "upsert_quarter_corrections",
        "publish_release_vintage",
    ],
    "quality": [
        "survey_extract", "census_param_values", "slice_cells", "distinct_codes", "duplicate_quarter_keys",
        "missing_vintages", "quarantine_bad_quarters", "select_measures", "annual_extract",
    ],
    "regional": [
        "area_labour_rates", "monthly_payroll_jobs", "allocate_unplaced_jobs", "nowcast_backtest", "base_industry_jobs",
        "baseline_job_projection",
    ],
    "streaming": ["streaming_establishment_years", "streaming_payroll_cells", "streaming_quarantine_quarters"],
}

CASES = [(module, name) for module, names in JOBS.items() for name in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_sql(spark, small_dir, module, name):
    plan = importlib.import_module(f"jobcells.plans.{module}")
    sql = getattr(importlib.import_module(f"jobcells.plans.{module}_sql"), f"{name.upper()}_SQL")
    assert_same_rows(getattr(plan, name)(spark, small_dir), duckdb_result(small_dir, sql))


ODD_CASES = [
    ("estimates", "combined_job_estimates"),
    ("estimates", "suppression_flags"),
    ("estimates", "margin_disclosure_check"),
    ("forecast", "forecast_jobs_matrix"),
    ("agriculture", "fill_down_up"),
    ("agriculture", "farm_employment"),
    ("agriculture", "add_farm_jobs"),
    ("estimates", "published_cell_drift"),
    ("loading", "upsert_quarter_corrections"),
    ("quality", "quarantine_bad_quarters"),
    ("streaming", "streaming_payroll_cells"),
    ("estimates", "quarter_revision_history"),
    ("estimates", "job_creation_and_loss"),
    ("estimates", "employer_disclosure_audit"),
    ("forecast", "forecast_revisions"),
    *[("regional", name) for name in JOBS["regional"]],
]


@pytest.mark.parametrize("module,name", ODD_CASES, ids=[n for _, n in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, module, name):
    """The same comparison on tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    plan = importlib.import_module(f"jobcells.plans.{module}")
    sql = getattr(importlib.import_module(f"jobcells.plans.{module}_sql"), f"{name.upper()}_SQL")
    assert_same_rows(getattr(plan, name)(spark, odd), duckdb_result(odd, sql))
