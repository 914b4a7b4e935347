"""The annual production run: landed files to estimates, release and forecast inputs, resumable.

Every output is written under ``run_dir``; a stage whose output is complete
is not rebuilt, so rerunning with the same ``run_dir`` after a stop resumes
where the previous attempt ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcells.operators import forecast
from jobcells.plans.forecast import macro_indicator_matrix
from jobcells.plans.loading import RELEASE_SCHEMA
from jobcells.plans.run import EstimatesRun
from jobcells.session import new_work_dir
from jobcells.sources.files import write_by_area_level, write_csv
from jobcells.sources.releases import ReleaseStore
from jobcells.sources.stages import is_complete, materialize

YEAR_COLUMNS = [str(y) for y in forecast.DEFAULT_YEARS]


def _once(spark: SparkSession, path: str, write) -> None:
    if not is_complete(spark, path):
        write(path)


def annual_production_run(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str | None = None,
    vintage: int = 2024,
    version: str = "v1",
) -> DataFrame:
    """Run the whole annual cycle and return a summary of its outputs (name, rows).

    Stages: establishment listing, cells by ownership, area cells, proprietor
    nowcast and combined cells, suppression flags and the published release
    (vintage, version; marked latest), the jobs matrix as one CSV per area
    level, the demographic and commuting drivers, the macro and vendor matrix, and the
    annual indicator series.
    """
    run_dir = (run_dir or new_work_dir(spark, "annual")).rstrip("/")
    run = EstimatesRun(spark, tables_dir, work_dir=f"{run_dir}/stages", resume=True)
    t = run.tables

    flags = run.suppression_flags()
    store = ReleaseStore(spark, f"{run_dir}/releases", RELEASE_SCHEMA)
    if not store.exists(vintage, version):
        store.publish(run.release(), vintage, version, latest=False)
    store.mark_latest(vintage, version)

    matrix = materialize(
        spark, f"{run_dir}/stages/jobs_matrix", lambda: forecast.forecast_jobs_matrix(run.combined(), t.series_labels)
    )
    _once(spark, f"{run_dir}/exports/jobs/area_type=region", lambda _: write_by_area_level(matrix, f"{run_dir}/exports/jobs", YEAR_COLUMNS))
    _once(
        spark,
        f"{run_dir}/exports/demographic_drivers",
        lambda p: write_csv(forecast.demographic_drivers(t.population_by_age, t.county_demographics, t.workforce_flows), p),
    )
    _once(spark, f"{run_dir}/exports/commuting_drivers", lambda p: write_csv(forecast.commuting_drivers(t.workforce_flows), p))
    _once(spark, f"{run_dir}/exports/indicator_matrix", lambda p: write_csv(macro_indicator_matrix(spark, tables_dir), p))
    indicators = materialize(
        spark, f"{run_dir}/stages/annual_indicators", lambda: forecast.annual_average(t.indicator_observations)
    )

    outputs = {
        "establishment_years": run.establishment_years(),
        "area_cells": run.area_cells(),
        "combined_cells": run.combined(),
        "suppression_flags": flags,
        "release": store.read_latest(),
        "jobs_matrix": matrix,
        "annual_indicators": indicators,
    }
    summary = None
    for name, df in outputs.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary
