"""How closely masked cells can be worked out from the totals around them.

A margin is a total and its members: an area's all-industry cell over its other
cells, or the cell of a region, metro or state over those of its counties.  A
reader knows every unmasked cell and what each margin leaves over, so the
ranges of a margin's other masked cells bound each one.  Ranges are passed from
margin to cell and back until they settle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcells.operators.disclosure import county_parents

CELL = ["year", "area_id", "ind_code"]
MARGIN = ["year", "kind", "margin_area", "margin_code"]
#: Ranges have settled when no end moves by more than this.
SETTLED = 1e-6
#: Passes over all margins between two written states.
PASSES = 4
NO_BOUND = float("inf")


def margins(cells: DataFrame, membership: DataFrame) -> DataFrame:
    """The total and the masked members of every margin that has both a total and a member; ``rest`` is total minus masked members."""
    row = ["area_type", "jobs", "masked", *CELL]
    industries = cells.select(*row, F.lit("industries").alias("kind"), F.col("area_id").alias("margin_area"), F.lit("10").alias("margin_code"), (F.col("ind_code") == "10").alias("total"))
    parents = county_parents(membership, ("region", "metro", "state")).withColumnRenamed("county_area_id", "area_id")
    counties = cells.where(F.col("area_type") == "county").join(parents, "area_id")
    counties = counties.select(*row, F.lit("counties").alias("kind"), F.col("parent_id").alias("margin_area"), F.col("ind_code").alias("margin_code"), F.lit(False).alias("total"))
    wholes = cells.where(F.col("area_type") != "county")
    wholes = wholes.select(*row, F.lit("counties").alias("kind"), F.col("area_id").alias("margin_area"), F.col("ind_code").alias("margin_code"), F.lit(True).alias("total"))
    margin = Window.partitionBy(*MARGIN)
    total, hidden = F.col("total"), F.col("masked") & ~F.col("total")
    every = industries.unionByName(counties).unionByName(wholes)
    every = every.withColumn("_totals", F.count_if(total).over(margin)).withColumn("_members", F.count_if(~total).over(margin))
    every = every.withColumn("rest", F.sum(F.when(total, F.col("jobs")).when(hidden, -F.col("jobs")).otherwise(0.0)).over(margin))
    return every.where((F.col("_totals") > 0) & (F.col("_members") > 0) & (total | hidden)).drop("_totals", "_members")


def narrowed(rows: DataFrame) -> DataFrame:
    """One pass: each masked cell's range cut by each of its margins."""
    margin, cell = Window.partitionBy(*MARGIN), Window.partitionBy(*CELL)
    total, low, high = F.col("total"), F.col("lower"), F.col("upper")
    open_ended = high == NO_BOUND

    def members(value) -> F.Column:
        return F.coalesce(F.sum(F.when(~total, value)).over(margin), F.lit(0.0))

    sums = rows.select(
        "*", members(low).alias("_low"), members(F.when(~open_ended, high)).alias("_high"), members(F.when(open_ended, 1.0)).alias("_open"),
        F.max(F.when(total, low)).over(margin).alias("_total_low"), F.max(F.when(total, high)).over(margin).alias("_total_high"),
    )
    others_open = F.col("_open") - F.when(open_ended & ~total, 1.0).otherwise(0.0)
    others_high = F.col("_high") - F.when(open_ended | total, 0.0).otherwise(high)
    most = F.when(total, F.when(F.col("_open") == 0, F.col("rest") + F.col("_high")).otherwise(NO_BOUND)).otherwise(
        F.col("_total_high") - F.col("rest") - (F.col("_low") - low)
    )
    least = F.when(total, F.col("rest") + F.col("_low")).when(others_open == 0, F.col("_total_low") - F.col("rest") - others_high)
    # sums are inexact in their last digits, and the range always holds the true figure
    cut = sums.withColumn("_least", F.least(F.greatest(low, least), "jobs")).withColumn("_most", F.greatest(F.least(high, most), "jobs"))
    return cut.select(*rows.drop("lower", "upper").columns, F.max("_least").over(cell).alias("lower"), F.min("_most").over(cell).alias("upper"))


def suppressed_cell_bounds(flags: DataFrame, membership: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The range ``lower`` to ``upper`` (null if unbounded) in which each masked cell must lie.

    Cells are not below 0, or below their jobs if negative.  ``keep`` writes the
    ranges after every few passes, so the plan stays flat.
    """
    cells = keep(flags.select("area_type", *CELL, F.coalesce("jobs", F.lit(0.0)).cast("double").alias("jobs"), F.coalesce("final_flag", F.lit(False)).alias("masked")))
    jobs, masked = F.col("jobs"), F.col("masked")
    start = F.when(masked, F.least(jobs, F.lit(0.0))).otherwise(jobs).alias("lower"), F.when(masked, NO_BOUND).otherwise(jobs).alias("upper")
    rows = keep(margins(cells, membership).select("*", *start))
    while True:
        after = rows.withColumn("_lower", F.col("lower")).withColumn("_upper", F.col("upper"))
        for _ in range(PASSES):
            after = narrowed(after)
        after = keep(after)
        # from no bound to one is a move, and no bound on both sides is none
        moved = (F.col("lower") - F.col("_lower") > SETTLED) | ((F.col("_upper") != F.col("upper")) & (F.col("_upper") - F.col("upper") > SETTLED))
        done, rows = after.where(moved).isEmpty(), after.drop("_lower", "_upper")
        if done:
            break
    found = rows.where("masked").groupBy(*CELL).agg(F.max("lower").alias("lower"), F.min("upper").alias("upper"))
    known = F.col("upper") - F.col("lower") <= SETTLED
    return cells.where("masked").join(found, CELL, "left").select(
        "year", "area_type", "area_id", "ind_code", "jobs",
        F.when(known, jobs).otherwise(F.coalesce("lower", F.least(jobs, F.lit(0.0)))).alias("lower"),
        F.when(known, jobs).when(F.col("upper") < NO_BOUND, F.col("upper")).alias("upper"),
    )
