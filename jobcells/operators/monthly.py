"""Monthly private jobs by area and sector, with reporting gaps closed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcells.operators.payroll import (
    PRIVATE,
    QUARTER_KEY,
    attach_industry_hierarchy,
    current_quarter_versions,
    spread,
    usable_county,
    usable_quarter,
)

ESTABLISHMENT = ["UI_ACCT_NUM", "RUN"]
#: Longest run of months without a value that is filled.
LONGEST_GAP = 24


def establishment_months(quarters: DataFrame, longest_gap: int = LONGEST_GAP) -> DataFrame:
    """One row per establishment and month with reported or filled jobs.

    ``month`` counts months (12 * year + month - 1).  Gaps of up to
    ``longest_gap`` months between two reported values lie on the straight
    line between them.  A month without a quarterly record takes its county,
    ownership and industry from the last record before it.

    Copies and corrections collapse before the rows of an establishment meet,
    so each window holds at most the months of one establishment.  The number
    of tasks grows with the records, as each task sorts all its months.
    """
    columns = [*QUARTER_KEY, "received_at", "naics", "OWN_CODE", "CNTY", "M1EMP", "M2EMP", "M3EMP"]
    records = current_quarter_versions(quarters.where(usable_quarter()), columns=columns)
    records = records.withColumn("start", F.col("YEAR") * 12 + (F.col("Quarter") - 1) * 3)
    records = spread(records, quarters.count(), *ESTABLISHMENT)
    establishment = Window.partitionBy(*ESTABLISHMENT)
    following = F.lead("start").over(establishment.orderBy("start"))
    own_end = F.col("start") + 2
    end = F.when(following - own_end - 1 <= longest_gap, following - 1).otherwise(own_end)
    months = records.withColumn("end", end).select(
        *ESTABLISHMENT, "naics", "OWN_CODE", "CNTY", "start", F.array("M1EMP", "M2EMP", "M3EMP").alias("reports"),
        F.explode(F.sequence("start", "end")).alias("month"),
    )
    months = months.withColumn("reported", F.get("reports", F.col("month") - F.col("start")))
    report = F.when(F.col("reported").isNotNull(), F.struct("month", F.col("reported").alias("jobs")))
    months = months.withColumn("before", F.last(report, ignorenulls=True).over(establishment.orderBy("month")))
    months = months.withColumn("after", F.last(report, ignorenulls=True).over(establishment.orderBy(F.desc("month"))))
    span = F.col("after.month") - F.col("before.month")
    passed = (F.col("month") - F.col("before.month")) / span
    line = F.col("before.jobs") + (F.col("after.jobs") - F.col("before.jobs")) * passed
    jobs = F.when(F.col("reported").isNotNull(), F.col("reported")).when(span <= longest_gap + 1, line)
    return months.select(
        *ESTABLISHMENT, "month", "naics", "OWN_CODE", "CNTY", jobs.alias("jobs"), F.col("reported").isNull().alias("filled")
    ).where(F.col("jobs").isNotNull())


def monthly_payroll_jobs(quarters: DataFrame, tree: DataFrame, areas: DataFrame, editions: Iterable[int]) -> DataFrame:
    """Private establishments and jobs by month, area and sector; ``filled_jobs`` is the part from filled months.

    Establishments are summed to counties and 6-digit codes before the codes
    and counties are looked up, so only those sums are copied into areas.
    """
    private = establishment_months(quarters).where((F.col("OWN_CODE") == PRIVATE) & usable_county())
    counties = private.groupBy("month", F.col("CNTY").alias("county_fips"), F.col("naics").alias("naics6_code")).agg(
        F.count(F.lit(1)).alias("establishments"), F.sum("jobs").alias("jobs"),
        F.sum(F.when(F.col("filled"), F.col("jobs")).otherwise(0.0)).alias("filled_jobs"),
    )
    dated = counties.withColumn("month", F.make_date(F.floor(F.col("month") / 12), F.col("month") % 12 + 1, F.lit(1)))
    classified = attach_industry_hierarchy(dated.withColumn("year", F.year("month")), tree, editions)
    placed = classified.join(areas.select("county_fips", "area_type", "area_id"), "county_fips")
    return placed.groupBy("month", "area_type", "area_id", "sector_code").agg(
        *[F.sum(c).alias(c) for c in ("establishments", "jobs", "filled_jobs")]
    )
