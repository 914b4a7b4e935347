"""Jobs reported without a usable county or industry, spread over the cells they may belong to."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcells.functions.columns import edition_for_year
from jobcells.operators.payroll import PRIVATE


def allocate_unplaced_jobs(listing: DataFrame, tree: DataFrame, areas: DataFrame, editions: Iterable[int]) -> DataFrame:
    """Jobs by year, county and industry that add up to all jobs of the year.

    ``listing`` has establishment years with any county or code.  Government
    ownerships are industries of their own ('01' to '03').  Jobs that lack a
    county go to the cells of their industry, jobs that lack an industry to
    the private cells of their county, and jobs that lack both to all private
    cells, in proportion to the jobs placed there.  Where no jobs are placed,
    they stay in a row of their own with the unknown parts null.

    The listing is summed once; what follows works on one row per year,
    county and industry, whatever the number of establishments.
    """
    counties = areas.where(F.col("area_type") == "county").select("county_fips", F.lit(True).alias("listed")).distinct()
    sectors = tree.select("naics_year", "naics6_code", "sector_code")
    summed = listing.groupBy("year", "county_fips", "own_code", "naics6_code").agg(F.sum("avg_emp_annual").alias("jobs"))
    known = (
        summed.withColumn("naics_year", edition_for_year("year", editions))
        .join(sectors, ["naics_year", "naics6_code"], "left")
        .join(counties, "county_fips", "left")
    )
    private = F.col("own_code") == PRIVATE
    cells = known.groupBy(
        "year",
        F.when(F.col("listed"), F.col("county_fips")).alias("county_fips"),
        F.when(private, F.col("sector_code")).otherwise(F.concat(F.lit("0"), F.col("own_code"))).alias("naics"),
        F.coalesce(private, F.lit(False)).alias("private"),
    ).agg(F.coalesce(F.sum("jobs"), F.lit(0.0)).alias("reported"))

    has_county, has_industry = F.col("county_fips").isNotNull(), F.col("naics").isNotNull()
    placed = has_county & has_industry

    def total(condition: F.Column, *key: str) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("reported"))).over(Window.partitionBy("year", *key)), F.lit(0.0))

    cells = cells.select(
        "*",
        total(placed, "naics").alias("in_industry"), total(~has_county & has_industry, "naics").alias("lacks_county"),
        total(placed & F.col("private"), "county_fips").alias("in_county"),
        total(has_county & ~has_industry, "county_fips").alias("lacks_industry"),
        total(placed & F.col("private")).alias("in_all"), total(~has_county & ~has_industry).alias("lacks_both"),
    )

    def part(jobs: str, base: str) -> F.Column:
        return F.coalesce(F.try_divide(F.col("reported") * F.col(jobs), F.col(base)), F.lit(0.0))

    private_parts = part("lacks_industry", "in_county") + part("lacks_both", "in_all")
    received = part("lacks_county", "in_industry") + F.when(F.col("private"), private_parts).otherwise(0.0)
    base = F.when(has_industry, F.col("in_industry")).when(has_county, F.col("in_county")).otherwise(F.col("in_all"))
    stays = (base == 0) & (F.col("reported") != 0)
    out = cells.where(placed | stays).select(
        "year", "county_fips", "naics", F.when(placed, F.col("reported")).otherwise(0.0).alias("placed"),
        F.when(placed, received).otherwise(F.col("reported")).alias("allocated"),
    )
    return out.withColumn("jobs", F.col("placed") + F.col("allocated"))
