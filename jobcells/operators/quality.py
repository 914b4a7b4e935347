"""Checks and profiles a person reads before publishing: duplicates, code profiles, slices, release diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTER_KEY = ["UI_ACCT_NUM", "RUN", "YEAR", "Quarter"]


def duplicate_cell_keys(area_cells: DataFrame) -> DataFrame:
    """(year, area_id, naics) combinations held by two or more cells, with how many levels they span."""
    return (
        area_cells.groupBy("year", "area_id", "naics")
        .agg(F.count(F.lit(1)).alias("cells"), F.countDistinct("lvl").alias("levels"))
        .where(F.col("cells") > 1)
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations occurring more than once, with their count."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def duplicate_quarter_keys(quarters: DataFrame) -> DataFrame:
    """Establishment quarters landed more than once: copies, distinct versions, first and last landing."""
    return (
        quarters.groupBy(*QUARTER_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("received_at").alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("rows") > 1)
    )


def distinct_values(df: DataFrame, cols: Sequence[str], sort: bool = True, **equals) -> DataFrame:
    """Distinct combinations of ``cols`` among rows equal to the given filters; nulls are values too.

    Sorted ascending with nulls last when ``sort`` (a range-partitioned sort,
    not a single task).
    """
    for c, v in equals.items():
        df = df.where(F.col(c) == F.lit(v))
    out = df.select(*cols).distinct()
    if sort:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    return out


def value_counts(df: DataFrame, column: str, **equals) -> DataFrame:
    """Each distinct value of ``column`` among rows matching all set filters, with its row count.

    Filters left as None are not applied.  Null forms a value of its own.
    """
    for c, v in equals.items():
        if v is not None:
            df = df.where(F.col(c) == F.lit(v))
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def slice_cells(df: DataFrame, order_by: str, limit: int, **equals) -> DataFrame:
    """Rows equal to every filter, in ``order_by`` order, the first ``limit`` with their rank.

    The limit is the feature here (a display slice); the sort is a top-k per
    task followed by a merge, so no task holds more than ``limit`` rows.
    """
    for c, v in equals.items():
        df = df.where(F.col(c) == F.lit(v))
    top = df.orderBy(F.col(order_by).asc_nulls_last()).limit(limit)
    w = Window.orderBy(F.col(order_by).asc_nulls_last())
    return top.withColumn("rank", F.row_number().over(w))


def compare_releases(current: DataFrame, prior: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Full outer comparison of two releases cell by cell (keys match null-safely)."""
    c = current.select(*keys, F.col(value).alias("_vc"), F.lit(True).alias("_in_c")).alias("c")
    p = prior.select(*keys, F.col(value).alias("_vp"), F.lit(True).alias("_in_p")).alias("p")
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]
    joined = c.join(p, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"c.{k}"), F.col(f"p.{k}")).alias(k) for k in keys],
        F.col("_vc").alias(f"{value}_current"),
        F.col("_vp").alias(f"{value}_prior"),
        (F.col("_vc") - F.col("_vp")).alias("diff"),
        F.coalesce(F.col("_in_c"), F.lit(False)).alias("in_current"),
        F.coalesce(F.col("_in_p"), F.lit(False)).alias("in_prior"),
    )


PUBLISHED_AREA_TYPES = ("county", "state")
DRIFT_KEY = ["year", "area_id", "own_code", "industry_code"]


def published_drift(
    combined: DataFrame,
    published: DataFrame,
    area_types: Sequence[str] = PUBLISHED_AREA_TYPES,
    tolerance: float = 1.0,
) -> DataFrame:
    """Payroll job estimates against the already public annual averages, cell by cell.

    Cells are keyed as the public table keys them: the all-industry total is ownership '0', the
    level-2 government cells '01'-'03' are ownerships '1'-'3' over all industries ('10'), and the
    other level-2 cells are private sectors (ownership '5').  Estimates of the area types the public
    table covers are joined full outer to the public figures of the estimated years, so a cell only
    one side holds is reported too.  ``drifted`` is true when the two differ by more than
    ``tolerance`` jobs and null when a side is missing; ``rel_diff`` is null when the public figure
    is 0 or missing.
    """
    lvl, naics = F.col("lvl"), F.col("naics")
    total = (lvl == 0) & (naics == "10")
    gov = (lvl == 2) & naics.isin("01", "02", "03")
    estimates = combined.where(F.col("area_type").isin(*area_types) & (total | (lvl == 2))).select(
        "year",
        "area_type",
        "area_id",
        F.when(total, F.lit("0")).when(gov, F.substring(naics, 2, 1)).otherwise(F.lit("5")).alias("own_code"),
        F.when(gov, F.lit("10")).otherwise(naics).alias("industry_code"),
        F.col("ws").cast("double").alias("payroll_jobs"),
        F.lit(True).alias("_in_estimates"),
    )
    # The estimated years are a calendar (a few dozen values), so the semi join broadcasts them.
    years = F.broadcast(estimates.select("year").distinct())
    public = published.join(years, "year", "left_semi").select(
        "year",
        F.col("area_fips").alias("area_id"),
        "own_code",
        "industry_code",
        F.col("annual_avg_emplvl").alias("published"),
        F.lit(True).alias("_in_published"),
    )
    diff = F.col("payroll_jobs") - F.col("published")
    return estimates.join(public, DRIFT_KEY, "full_outer").select(
        *DRIFT_KEY,
        "area_type",
        "payroll_jobs",
        "published",
        diff.alias("diff"),
        F.try_divide(diff, F.col("published")).alias("rel_diff"),
        (F.abs(diff) > F.lit(tolerance)).alias("drifted"),
        F.coalesce(F.col("_in_estimates"), F.lit(False)).alias("in_estimates"),
        F.coalesce(F.col("_in_published"), F.lit(False)).alias("in_published"),
    )
