"""Area jobs beside national jobs: dependence on outside demand, and projections at constant shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcells.operators.payroll import ALL_INDUSTRIES, PRIVATE

SECTOR_LEVEL = 2


def national_jobs(annual: DataFrame, labels: DataFrame) -> DataFrame:
    """National jobs by year and industry code, from the series that the labels give each industry.

    An industry with several series has their sum, and no row for a year in
    which one of them has no value.  Government ownerships 1 to 3 of all
    industries have the codes '01' to '03', as in the area cells.
    """
    own, naics = F.col("own_code"), F.col("naics")
    government = (naics == ALL_INDUSTRIES) & own.isin("1", "2", "3")
    code = F.when(own == PRIVATE, naics).when(government, F.concat(F.lit("0"), own))
    series = labels.select(code.alias("naics"), "series_id").dropna().distinct()
    series = series.withColumn("needed", F.count(F.lit(1)).over(Window.partitionBy("naics")))
    values = annual.where(F.col("value").isNotNull()).select("series_id", F.year("date").alias("year"), "value")
    sums = values.join(series, "series_id").groupBy("year", "naics", "needed").agg(
        F.sum("value").alias("national"), F.count(F.lit(1)).alias("found")
    )
    return sums.where(F.col("found") == F.col("needed")).select("year", "naics", "national")


def base_industry_jobs(cells: DataFrame, national: DataFrame, tree: DataFrame) -> DataFrame:
    """Jobs and wages of each area's sectors beyond what the area would have with the nation's industry mix.

    ``cells`` are payroll area cells.  Sectors without national jobs in a year
    and government cells take no part in that year, neither in the nation's
    total nor in the area's.
    """
    sectors = tree.select(F.col("sector_code").alias("naics")).distinct()
    nation = F.sum("national").over(Window.partitionBy("year"))
    shares = national.join(sectors, "naics", "left_semi").select(
        "year", "naics", F.try_divide("national", nation).alias("national_share")
    )
    area = F.sum("employment").over(Window.partitionBy("year", "area_type", "area_id"))
    kept = cells.where(F.col("lvl") == SECTOR_LEVEL).join(shares, ["year", "naics"]).withColumn("area_jobs", area)
    employment, wages, base = F.col("employment"), F.col("wages"), F.col("base_jobs")
    surplus = employment - F.col("national_share") * F.col("area_jobs")
    out = kept.withColumn("base_jobs", F.when(surplus < 0, 0.0).otherwise(surplus))
    return out.select(
        "year", "area_type", "area_id", "naics", "employment", "national_share",
        F.try_divide(F.try_divide(employment, F.col("area_jobs")), F.col("national_share")).alias("location_quotient"),
        "base_jobs",
        F.when(wages.isNotNull() & (employment == 0), 0.0).otherwise(F.try_divide(wages * base, employment)).alias("base_wages"),
    )


def baseline_projection(cells: DataFrame, national: DataFrame, base_year: int, years: Sequence[int]) -> DataFrame:
    """Jobs of ``years`` if every area keeps its share of each industry's national jobs of ``base_year``.

    ``cells`` are the combined level-2 cells of ``base_year``.  Where national
    jobs of either year are missing, or are 0 in the base year, a cell keeps
    its jobs.  All industries of an area are the sum of its projected cells.
    """
    start = national.where(F.col("year") == base_year).select("naics", F.col("national").alias("start"))
    change = national.where(F.col("year") > base_year).join(start, "naics").select(
        "year", "naics", F.try_divide("national", "start").alias("change")
    )
    ahead = F.array(*[F.lit(int(y)) for y in years]).cast("array<int>")
    future = cells.select(F.explode(ahead).alias("year"), "lvl", "area_type", "area_id", "naics", "jobs")
    future = future.join(change, ["year", "naics"], "left").select(
        "year", "lvl", "area_type", "area_id", "naics", (F.col("jobs") * F.coalesce("change", F.lit(1.0))).alias("jobs")
    )
    totals = future.groupBy("year", "area_type", "area_id").agg(F.sum("jobs").alias("jobs")).select(
        "year", F.lit(0).alias("lvl"), "area_type", "area_id", F.lit(ALL_INDUSTRIES).alias("naics"), "jobs"
    )
    return future.unionByName(totals)
