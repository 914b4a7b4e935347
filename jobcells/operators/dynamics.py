"""How payroll jobs change: between landings of one quarter, and between years of one establishment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcells.operators.payroll import PRIVATE, QUARTER_KEY, spread, usable_quarter

#: Sums of changes are rounded to this many places, so that what cancels out leaves exactly 0.
PLACES = 6
#: Smaller changes of an establishment's jobs are no change.
LEAST_CHANGE = 1e-6


def revision_history(quarters: DataFrame) -> DataFrame:
    """Establishments, jobs and wages held for each quarter at the end of each month in which rows of it landed.

    Every establishment gives one row for each month with landings of it: its
    latest figures minus those it had before.  Running sums of these changes
    are the quarter's state, so no month is worked out from scratch, and the
    windows run over one establishment's months or one quarter's.
    """
    landed = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    figures = F.struct((F.col("M1EMP") + F.col("M2EMP") + F.col("M3EMP")).alias("jobs"), F.col("TOTAL_WAGES").alias("wages"))
    held = quarters.where(usable_quarter()).groupBy(*QUARTER_KEY, F.last_day(landed).alias("as_of")).agg(
        F.max_by(figures, "received_at").alias("now")
    )
    before = F.lag("now").over(Window.partitionBy(*QUARTER_KEY).orderBy("as_of"))
    changes = held.withColumn("before", before)

    def change(name: str) -> F.Column:
        return F.sum(F.coalesce(f"now.{name}", F.lit(0.0)) - F.coalesce(f"before.{name}", F.lit(0.0))).alias(name)

    months = changes.groupBy(F.col("YEAR").alias("year"), F.col("Quarter").alias("qtr"), "as_of").agg(
        F.sum(F.when(F.col("before").isNull(), 1).otherwise(0)).alias("establishments"), change("jobs"), change("wages")
    )
    quarter = Window.partitionBy("year", "qtr").orderBy("as_of")
    so_far = quarter.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = quarter.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    state = months.select(
        "year", "qtr", "as_of", F.sum("establishments").over(so_far).alias("establishments"),
        (F.round(F.sum("jobs").over(so_far), PLACES) / 3).alias("jobs"), F.round(F.sum("wages").over(so_far), PLACES).alias("wages"),
    )
    return state.withColumn("job_share", F.try_divide("jobs", F.last("jobs").over(whole)))


def job_flows(listing: DataFrame, areas: DataFrame) -> DataFrame:
    """Private jobs that establishments added and removed since the year before, by area and sector.

    Each establishment year counts in its own year and, as what came before, in
    the next one, so the years meet in a ``groupBy`` instead of a self join.
    Rows are shuffled once, by establishment, to more tasks the more there are;
    both sums over an establishment reuse that.
    """
    private = listing.where(F.col("own_code") == PRIVATE).select("year", "seasid", "county_fips", "sector_code", "avg_emp_annual")
    years = {r[0] for r in private.select("year").distinct().collect()}  # a few dozen
    compared = sorted(y for y in years if y - 1 in years)
    placed = spread(private, listing.count(), "seasid").join(areas, "county_fips")
    member = ["area_type", "area_id", "sector_code", "seasid"]
    jobs = placed.groupBy(*member, "year").agg(F.coalesce(F.sum("avg_emp_annual"), F.lit(0.0)).alias("jobs"))
    none = F.lit(0.0)
    own = F.struct("year", F.col("jobs").alias("now"), none.alias("before"))
    following = F.struct((F.col("year") + 1).alias("year"), none.alias("now"), F.col("jobs").alias("before"))
    both = jobs.select(*member, F.inline(F.array(own, following))).where(F.col("year").isin(compared))
    both = both.groupBy(*member, "year").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    opens, closes = (F.col("before") == 0) & (F.col("now") != 0), (F.col("now") == 0) & (F.col("before") != 0)
    change = F.when(opens | closes, 0.0).otherwise(F.col("now") - F.col("before"))

    def total(condition: F.Column, value) -> F.Column:
        return F.sum(F.when(condition, value).otherwise(F.lit(0).cast("double")))

    return both.where("now <> 0 or before <> 0").groupBy("year", "area_type", "area_id", "sector_code").agg(
        F.sum("now").alias("jobs"),
        total(opens, F.col("now")).alias("opened"),
        total(closes, F.col("before")).alias("closed"),
        total(change >= LEAST_CHANGE, change).alias("expanded"),
        total(change <= -LEAST_CHANGE, -change).alias("contracted"),
        F.count_if(opens).alias("units_opened"),
        F.count_if(closes).alias("units_closed"),
    )
