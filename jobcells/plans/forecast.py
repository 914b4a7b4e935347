"""Named jobs that build the forecasting model's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.operators import forecast
from jobcells.operators.frames import single_value, stack, to_long, to_wide
from jobcells.plans.run import EstimatesRun
from jobcells.session import new_work_dir
from jobcells.sources.files import read_csv_export, write_by_area_level, write_csv
from jobcells.sources.stages import materialize
from jobcells.sources.tables import Landed

YEAR_COLUMNS = [str(y) for y in forecast.DEFAULT_YEARS]


def forecast_jobs_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Combined job measures as one series per measure, industry and area, one column per year.

    Also writes one CSV file per area level (county, state, region) below ``out_dir``.
    """
    run = EstimatesRun(spark, tables_dir)
    matrix = materialize(
        spark, f"{run.work_dir}/jobs_matrix", lambda: forecast.forecast_jobs_matrix(run.combined(), run.tables.series_labels)
    )
    write_by_area_level(matrix, out_dir or f"{run.work_dir}/jobs_matrix_csv", YEAR_COLUMNS)
    return matrix


def export_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("var", T.StringType())] + [T.StructField(y, T.DoubleType()) for y in YEAR_COLUMNS]
    )


def export_by_area_level(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the jobs matrix as one CSV per area level (county, state, region) and read the files back."""
    out = out_dir or f"{new_work_dir(spark, 'jobs_matrix')}/csv"
    forecast_jobs_matrix(spark, tables_dir, out)
    back = read_csv_export(spark, out, export_schema())
    return back.select("area_type", "var", *YEAR_COLUMNS)


def _csv_round_trip(spark: SparkSession, df: DataFrame, out: str) -> DataFrame:
    write_csv(df, out)
    return read_csv_export(spark, out, df.schema)


def demographic_drivers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statewide yearly demographic drivers, written as a header CSV (NA for null) and read back."""
    t = Landed(spark, tables_dir)
    df = forecast.demographic_drivers(t.population_by_age, t.county_demographics, t.workforce_flows)
    return _csv_round_trip(spark, df, out_dir or f"{new_work_dir(spark, 'drivers')}/demographic_drivers")


def commuting_drivers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Statewide yearly commuting drivers, written as a header CSV (NA for null) and read back."""
    t = Landed(spark, tables_dir)
    df = forecast.commuting_drivers(t.workforce_flows)
    return _csv_round_trip(spark, df, out_dir or f"{new_work_dir(spark, 'drivers')}/commuting_drivers")


def series_id_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County labour market series ids to fetch."""
    return forecast.series_id_grid(Landed(spark, tables_dir).area_counties)


def county_labour_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly county labour market values of the series grid."""
    t = Landed(spark, tables_dir)
    return forecast.county_labour_series(forecast.series_id_grid(t.area_counties), t.indicator_observations)


def annual_indicator_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro and vendor series as annual means dated 1 January."""
    return forecast.annual_average(Landed(spark, tables_dir).indicator_observations)


def macro_indicator_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual macro and vendor series named through the series labels, one column per year (1990 on)."""
    t = Landed(spark, tables_dir)
    annual = forecast.annual_average(t.indicator_observations)
    labelled = forecast.label_series(annual, t.series_labels)
    last = labelled.agg(F.max(F.year("date"))).first()[0] or 1990
    dates = [f"{y}-01-01" for y in range(1990, last + 1)]
    return forecast.indicator_matrix(labelled, dates)


def _indicator_file(spark: SparkSession, series: DataFrame, out: str) -> DataFrame:
    """One source's named series as a header CSV with a column per year; the file read back in long form."""
    rows = series.select("series_id", "var", F.year("date").alias("year"), "value")
    years = sorted(r[0] for r in rows.select("year").distinct().collect())
    back = _csv_round_trip(spark, to_wide(rows, ["series_id", "var"], "year", "value", years), out)
    return to_long(back, ["series_id", "var"], [str(y) for y in years], "year")


def forecast_input_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every file that the forecasting model reads, one header CSV each, and return them all in long form.

    Jobs by area level, macro and vendor series have a column per year, the
    demographic and commuting drivers a row per year.  Nulls are written as NA.
    Two values for one variable and year of a file are refused.
    """
    run = EstimatesRun(spark, tables_dir)
    out = out_dir or f"{run.work_dir}/forecast_inputs"
    labels = run.tables.series_labels
    matrix = materialize(spark, f"{run.work_dir}/jobs_matrix", lambda: forecast.forecast_jobs_matrix(run.combined(), labels))
    files = {}
    for level in ("county", "state", "region"):
        years = [single_value(y, "variable and year").alias(y) for y in YEAR_COLUMNS]
        rows = matrix.where(F.col("area_type") == level).groupBy("var").agg(*years)
        back = _csv_round_trip(spark, rows, f"{out}/{level}_jobs_est")
        files[f"{level}_jobs_est"] = to_long(back, ["var"], YEAR_COLUMNS, "year")
    named = forecast.label_series(forecast.annual_average(run.tables.indicator_observations), labels)
    for source in ("macro", "vendor"):
        files[f"{source}_vars"] = _indicator_file(spark, named.where(F.col("source") == source), f"{out}/{source}_vars")
    for name, drivers in (("demo_vars", demographic_drivers), ("lehd_vars", commuting_drivers)):
        back = drivers(spark, tables_dir, f"{out}/{name}")
        files[name] = to_long(back, ["year"], [c for c in back.columns if c != "year"], "var")
    return stack(files, tag="file").select("file", "series_id", "var", F.col("year").cast("int"), F.col("value").cast("double"))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor's forecast releases, each value beside the one released before it."""
    return forecast.forecast_revisions(Landed(spark, tables_dir).indicator_observations.where(F.col("source") == "vendor"))
