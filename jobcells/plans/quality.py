"""Named jobs that profile, validate and slice the landed tables before and after estimation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcells.operators import frames, payroll, quality, validation
from jobcells.plans.run import EstimatesRun
from jobcells.session import new_work_dir
from jobcells.sources.stages import write_table
from jobcells.sources.tables import Landed

SURVEY_COLUMNS = [
    "STATE_ALPHA", "AGG_LEVEL_DESC", "COUNTY_CODE", "SECTOR_DESC", "GROUP_DESC", "COMMODITY_DESC", "CLASS_DESC",
    "STATISTICCAT_DESC", "DOMAIN_DESC", "UNIT_DESC", "SHORT_DESC", "YEAR",
]

SURVEY_DEFAULTS = {"STATE_ALPHA": "QX", "SECTOR_DESC": "ECONOMICS", "COMMODITY_DESC": "LABOR"}


def survey_extract_rows(census: DataFrame, **filters) -> DataFrame:
    """Farm census rows equal to every set filter (None leaves a column unfiltered).

    The filters are plain equality predicates, so they reach the Parquet scan.
    """
    unknown = set(filters) - set(SURVEY_COLUMNS)
    if unknown:
        raise ValueError(f"unknown survey filters: {sorted(unknown)}")
    for col, value in filters.items():
        if value is not None:
            census = census.where(F.col(col) == F.lit(value))
    return census


def survey_extract(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    """Farm census rows under optional equality filters (defaults: state QX, economics, labour)."""
    chosen = {**SURVEY_DEFAULTS, **filters}
    return survey_extract_rows(Landed(spark, tables_dir).farm_census, **chosen)


def census_param_values(spark: SparkSession, tables_dir: str, column: str = "COMMODITY_DESC", **filters) -> DataFrame:
    """Values a farm census column takes under optional filters (default: economics sector), with row counts."""
    chosen = {"SECTOR_DESC": "ECONOMICS", **filters}
    return quality.value_counts(Landed(spark, tables_dir).farm_census, column, **chosen)


def slice_cells(
    spark: SparkSession, tables_dir: str, area_fips: str = "59031", year: int = 2020, own_code: str = "5", limit: int = 10
) -> DataFrame:
    """One display slice of the published figures, in industry order, first ``limit`` rows with their rank."""
    pub = Landed(spark, tables_dir).published_cells
    return quality.slice_cells(pub, "industry_code", limit, area_fips=area_fips, year=year, own_code=own_code)


def distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (year, quarter, ownership, county) combinations of the landed quarterly records, sorted."""
    q = Landed(spark, tables_dir).establishment_quarters
    return quality.distinct_values(q, ["YEAR", "Quarter", "OWN_CODE", "CNTY"])


def duplicate_quarter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment quarters landed more than once, with copies, versions and landing times."""
    return quality.duplicate_quarter_keys(Landed(spark, tables_dir).establishment_quarters)


def missing_vintages(spark: SparkSession, tables_dir: str, loaded: Iterable[int] = (), since: int = 2000) -> DataFrame:
    """Nonemployer vintages from ``since`` on that are available but not in ``loaded``."""
    from jobcells.sources.ingest import missing_vintages as missing

    available = Landed(spark, tables_dir).nonemployer_counts
    held = spark.createDataFrame([(int(v),) for v in loaded], "vintage int")
    return missing(available, held, since)


def quarantine_bad_quarters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined quarterly records with the first reason each cannot enter the estimates.

    Writes the quarantined rows, the usable rows and the counts per reason
    as tables under ``out_dir`` and returns the quarantine table.
    """
    t = Landed(spark, tables_dir)
    tree = t.industry_tree
    flagged = validation.with_reason(t.establishment_quarters, tree, payroll.industry_editions(tree))
    out = out_dir or new_work_dir(spark, "quarantine")
    write_table(validation.quarantined(flagged), f"{out}/quarantined")
    write_table(validation.usable(flagged), f"{out}/usable", partition_by=["YEAR"])
    write_table(validation.reason_counts(spark.read.parquet(f"{out}/quarantined")), f"{out}/reason_counts")
    return spark.read.parquet(f"{out}/quarantined")


def approx_distinct_establishments(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate count of distinct establishments per year and area (HyperLogLog sketches).

    Each usable record updates one sketch of its (year, county), built map-side and merged, so
    a county holding most records costs no more than any other.  The county sketches (one per
    county and year, a few kilobytes each) are then unioned into every area the county belongs
    to, so the raw records are never multiplied by the number of areas.  ``lg_config_k`` = 14
    gives about 0.8% relative standard error; small counts are kept exactly.
    """
    t = Landed(spark, tables_dir)
    q = t.establishment_quarters.where(payroll.usable_quarter() & payroll.usable_county())
    county_sketches = q.groupBy(F.col("YEAR").alias("year"), F.col("CNTY").alias("county_fips")).agg(
        F.hll_sketch_agg(F.concat_ws("", "UI_ACCT_NUM", "RUN"), lg_config_k).alias("_sketch")
    )
    areas = t.area_counties.select("county_fips", "area_type", "area_id")
    return county_sketches.join(areas, "county_fips").groupBy("year", "area_type", "area_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias("establishments")
    )


def approx_establishment_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of private establishment size per sector and year (rank error 1/accuracy)."""
    listing = EstimatesRun(spark, tables_dir).establishment_years()
    rows = listing.where((F.col("own_code") == "5") & F.col("avg_emp_annual").isNotNull())
    q = F.percentile_approx("avg_emp_annual", [0.5, 0.9], accuracy)
    return rows.groupBy("year", "sector_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "year", "sector_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def select_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined cells narrowed for disclosure review: payroll, income and flag columns dropped,
    proprietor measures zero-filled."""
    combined = EstimatesRun(spark, tables_dir).combined()
    return frames.select_measures(
        combined,
        ids=["year", "lvl", "area_type", "area_id", "naics"],
        drop=frames.Columns(contains=("ws", "inc"), prefixes=("f_",)),
        zero_fill=frames.Columns(pattern=r"^(prop|jobs|firms)$"),
    )


def annual_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual rows of the state's payroll extract, county from the area code, named columns kept."""
    return payroll.annual_extract(Landed(spark, tables_dir).state_payroll_extract)
