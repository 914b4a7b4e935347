"""Named jobs of regional analysis: monthly series, unplaced jobs, labour rates, base industries, projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcells.operators import forecast, monthly, national, payroll, placement, proprietors
from jobcells.plans.forecast import county_labour_series
from jobcells.plans.run import EstimatesRun
from jobcells.sources.tables import Landed


def _vendor_years(t: Landed) -> DataFrame:
    """Annual values of the vendor's national job series."""
    return forecast.annual_average(t.indicator_observations).where(F.col("source") == "vendor")


def area_labour_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unemployment of regions, metro areas and the state, from the counts of their counties."""
    return forecast.area_labour_rates(county_labour_series(spark, tables_dir), Landed(spark, tables_dir).area_counties)


def monthly_payroll_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly private jobs by area and sector with reporting gaps closed, to set beside monthly surveys."""
    t = Landed(spark, tables_dir)
    tree = t.industry_tree
    return monthly.monthly_payroll_jobs(t.establishment_quarters, tree, t.area_counties, payroll.industry_editions(tree))


def allocate_unplaced_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs by county and industry that add up to all jobs reported, with or without a usable county or code."""
    t = Landed(spark, tables_dir)
    tree = t.industry_tree
    current = payroll.current_quarter_versions(t.establishment_quarters, columns=payroll.ANNUAL_INPUT_COLUMNS)
    listing = payroll.stack_establishment_eras(
        payroll.annualize_quarters(current, any_county=True), payroll.legacy_establishment_years(t.legacy_establishments)
    )
    return placement.allocate_unplaced_jobs(listing, tree, t.area_counties, payroll.industry_editions(tree))


def nowcast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the proprietor nowcast would have been off in each released year, and how far no growth."""
    run = EstimatesRun(spark, tables_dir)
    return proprietors.nowcast_backtest(run.proprietor_area_cells(), run.growth())


def base_industry_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs and wages in each area and sector that depend on demand from outside the area."""
    run = EstimatesRun(spark, tables_dir)
    t = run.tables
    jobs = national.national_jobs(_vendor_years(t), t.series_labels)
    return national.base_industry_jobs(run.area_cells(), jobs, t.industry_tree)


def baseline_job_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs by area and industry as far as the national forecast reaches, at today's shares of national jobs."""
    run = EstimatesRun(spark, tables_dir)
    cells = run.combined().where(F.col("lvl") == national.SECTOR_LEVEL)
    base_year = cells.agg(F.max("year")).first()[0] or 0
    vendor = _vendor_years(run.tables)
    reached = vendor.where(F.col("value").isNotNull() & (F.year("date") > base_year))
    years = sorted(r[0] for r in reached.select(F.year("date")).distinct().collect())  # a few dozen
    jobs = national.national_jobs(vendor, run.tables.series_labels)
    return national.baseline_projection(cells.where(F.col("year") == base_year), jobs, base_year, years)
