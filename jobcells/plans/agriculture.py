"""Named jobs over the farm census extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcells.operators import agriculture as ag
from jobcells.plans.run import EstimatesRun
from jobcells.sources.tables import Landed


def farm_operators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators or producers whose primary occupation is farming, statewide rows as county '000'."""
    return ag.farm_operators(Landed(spark, tables_dir).farm_census)


def farm_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hired farm workers employed 150 days or more, statewide rows as county '000'."""
    return ag.farm_workers(Landed(spark, tables_dir).farm_census)


def parse_withheld_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census count text as numbers ('(D)' withheld -> null, commas removed)."""
    census = Landed(spark, tables_dir).farm_census
    return ag.with_value_number(census).select(
        "YEAR", "AGG_LEVEL_DESC", "COUNTY_CODE", "SHORT_DESC", "CLASS_DESC", "VALUE", "value_num"
    )


def complete_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every farm operator county in every census year, with its observations where they exist."""
    operators = ag.farm_operators(Landed(spark, tables_dir).farm_census)
    return ag.complete_panel(operators, ag.census_years(operators))


def _worker_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = ag.worker_counts(ag.farm_workers(Landed(spark, tables_dir).farm_census))
    return ag.annual_panel(series, "workers")


def interpolate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hired farm workers per county for every year 2001-2024, straight-line between census years."""
    return ag.in_years(ag.interpolate_linear(_worker_panel(spark, tables_dir), "workers"))


def fill_down_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interpolated worker series with its ends carried flat within each county."""
    return ag.fill_down_up(interpolate_linear(spark, tables_dir), "workers")


def farm_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual farm jobs (operators plus hired workers) per county, 2001-2024."""
    return ag.farm_employment(Landed(spark, tables_dir).farm_census)


def add_farm_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined job cells with farm jobs added to the agriculture sector (others get 0)."""
    run = EstimatesRun(spark, tables_dir)
    farm = ag.farm_employment(run.tables.farm_census)
    return ag.add_farm_jobs(run.combined(), farm, run.tables.area_counties).select(
        "year", "lvl", "area_type", "area_id", "naics", "ws", "prop", "ag_jobs", "jobs", F.col("inc"), "firms"
    )
