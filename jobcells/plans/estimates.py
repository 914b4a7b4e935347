"""Named jobs of the estimates cycle.

Each function takes a session and the folder of landed tables and returns
the result DataFrame.  Jobs that share a stage build it through one
``EstimatesRun``, which writes it once under the session's checkpoint
directory.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcells.operators import bounds, disclosure, dynamics, payroll, proprietors
from jobcells.plans.loading import RELEASE_SCHEMA
from jobcells.plans.run import EstimatesRun
from jobcells.sources.releases import ReleaseStore
from jobcells.sources.stages import materialize, write_table
from jobcells.sources.tables import Landed


def establishment_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified annual establishment listing, 2001 on (written as a table)."""
    return EstimatesRun(spark, tables_dir).establishment_years()


def county_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll cells by county for every industry level, with government and total cells."""
    return EstimatesRun(spark, tables_dir).county_cells()


def wage_salary_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll job and wage cells for every level, ownership group and area."""
    return EstimatesRun(spark, tables_dir).area_cells()


def clean_establishment_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, filtered view of the landed quarterly records."""
    return payroll.clean_establishment_quarters(Landed(spark, tables_dir).establishment_quarters)


def payroll_jobs_by_area_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private payroll jobs and wages by area and sector from the quarterly records alone."""
    t = Landed(spark, tables_dir)
    tree = t.industry_tree
    return payroll.private_sector_cells(
        t.establishment_quarters, tree, t.area_counties, payroll.industry_editions(tree)
    )


def growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year payroll job change per area and industry, levels 0-3."""
    return EstimatesRun(spark, tables_dir).growth()


def level_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll cell totals by year, level and area type (reconciliation report)."""
    return payroll.level_totals(EstimatesRun(spark, tables_dir).area_cells())


def proprietor_county_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nonemployer rows classified by industry level, per county and year."""
    return EstimatesRun(spark, tables_dir).proprietor_county_cells()


def proprietor_area_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proprietors, receipts and flag counts by year, area and level."""
    return EstimatesRun(spark, tables_dir).proprietor_area_cells()


def nowcast_proprietors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proprietor cells plus one year advanced by payroll growth."""
    return EstimatesRun(spark, tables_dir).nowcast()


def nowcast_proprietors_to_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proprietor cells advanced year by year to the latest payroll year."""
    return EstimatesRun(spark, tables_dir).nowcast_to_latest()


def combined_job_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll plus proprietor cells: jobs, income and firms (written as a table)."""
    return EstimatesRun(spark, tables_dir).combined()


def region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined county cells rolled up to regions."""
    run = EstimatesRun(spark, tables_dir)
    return proprietors.region_rollup(run.combined(), run.tables.area_counties)


def suppression_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell in disclosure scope with its public figure and suppression flags."""
    return EstimatesRun(spark, tables_dir).suppression_flags()


def release_jobs(
    spark: SparkSession, tables_dir: str, root: str | None = None, vintage: int = 2024, version: str = "v1"
) -> DataFrame:
    """Publish the jobs table, masked cells as null, as a release marked latest; return it as stored.

    The audit of masked jobs is written beside it, under ``<root>/suppressed_totals``.
    """
    run = EstimatesRun(spark, tables_dir)
    root = root or f"{run.work_dir}/releases"
    store = ReleaseStore(spark, root, RELEASE_SCHEMA)
    write_table(disclosure.suppressed_totals(run.suppression_flags()), f"{root}/suppressed_totals")
    store.publish(run.release(), vintage, version)
    return store.read_latest().select(*RELEASE_SCHEMA.fieldNames())


def suppressed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of jobs hidden by suppression."""
    return disclosure.suppressed_totals(EstimatesRun(spark, tables_dir).suppression_flags())


def margin_disclosure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked county cells still recoverable from an unmasked region or state total."""
    run = EstimatesRun(spark, tables_dir)
    return disclosure.margin_disclosure_check(run.suppression_flags(), run.tables.area_counties)


def iterative_complementary_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complementary suppression repeated until no group or county margin exposes a masked cell."""
    run = EstimatesRun(spark, tables_dir)
    counter = itertools.count()

    def keep(df: DataFrame) -> DataFrame:
        return materialize(spark, f"{run.work_dir}/suppression_round_{next(counter)}", lambda: df, reuse=False)

    return disclosure.iterative_suppression(run.suppression_flags(), run.tables.area_counties, keep)


def duplicate_cell_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, area, industry) combinations held by more than one payroll cell."""
    from jobcells.operators import quality

    return quality.duplicate_cell_keys(EstimatesRun(spark, tables_dir).area_cells())


def published_cell_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payroll estimates against the public annual averages per area, ownership and sector."""
    from jobcells.operators import quality

    run = EstimatesRun(spark, tables_dir)
    return quality.published_drift(run.combined(), run.tables.published_cells)


DEFAULT_CUTOFF = "2025-03-31T23:59:59Z"


def compare_vintages(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Current public jobs table against the one the records landed by ``cutoff`` give.

    The cutoff carries its zone ('Z' = UTC), so it names the same instant in any session time zone.
    """
    from jobcells.operators import quality

    current = EstimatesRun(spark, tables_dir, names=False)
    landed = current.tables.establishment_quarters
    prior_rows = landed.where(F.col("received_at") <= F.lit(cutoff).cast("timestamp"))
    prior = EstimatesRun(spark, tables_dir, quarters=prior_rows, names=False)
    return quality.compare_releases(current.release(), prior.release(), ["year", "area_id", "ind_code"], "jobs")


def quarter_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quarter's payroll jobs as they stood at the end of every month in which records of it landed."""
    return dynamics.revision_history(Landed(spark, tables_dir).establishment_quarters)


def job_creation_and_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private jobs added and removed by opening, growing, shrinking and closing establishments."""
    run = EstimatesRun(spark, tables_dir)
    return dynamics.job_flows(run.establishment_years(), run.tables.area_counties)


def employer_disclosure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private cells that pass the disclosure rule only because one employer counts as several firms."""
    run = EstimatesRun(spark, tables_dir)
    columns = [*payroll.QUARTER_KEY, "EIN", "received_at", "naics", "OWN_CODE", "CNTY", "M1EMP", "M2EMP", "M3EMP"]
    current = payroll.current_quarter_versions(run.quarters, columns=columns)
    private = current.where(payroll.usable_quarter() & payroll.usable_county() & (F.col("OWN_CODE") == payroll.PRIVATE))
    classified = payroll.attach_industry_hierarchy(private, run.tables.industry_tree, run.editions, "naics")
    return disclosure.hidden_by_employer(classified, run.tables.area_counties)


def suppressed_cell_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely a reader of the public jobs table can pin down each masked cell."""
    run = EstimatesRun(spark, tables_dir)
    counter = itertools.count()

    def keep(df: DataFrame) -> DataFrame:
        return materialize(spark, f"{run.work_dir}/cell_bounds_{next(counter)}", lambda: df, reuse=False)

    return bounds.suppressed_cell_bounds(run.suppression_flags(), run.tables.area_counties, keep)
