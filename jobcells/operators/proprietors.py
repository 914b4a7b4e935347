"""Self-employed (nonemployer) cells, the one-year nowcast and the combined job series."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcells.functions.columns import edition_for_year

TOTAL_CODE_RAW = "00"
ALL_INDUSTRIES = "10"
CELL_KEY = ["year", "area_type", "area_id", "lvl", "naics"]


def industry_levels(tree: DataFrame) -> DataFrame:
    """(edition, code, lvl) for the sector (2) and 3-digit (3) codes of each edition.

    A fixed-size dimension: at most a few hundred codes per edition.
    """
    sectors = tree.select("naics_year", F.col("sector_code").alias("naics"), F.lit(2).alias("lvl"))
    threes = tree.select("naics_year", F.col("naics3_code").alias("naics"), F.lit(3).alias("lvl"))
    return sectors.unionByName(threes).distinct()


def classify_nonemployers(raw: DataFrame, tree: DataFrame, editions: Iterable[int]) -> DataFrame:
    """One row per nonemployer row: year, county, code ('00' recoded '10'), level and renamed measures.

    Level is 0 for '10', 2 for a sector and 3 for a 3-digit code of the
    edition in force for the vintage, otherwise null.  Codes compare as text.
    """
    coded = raw.select(
        F.col("vintage").alias("year"),
        F.col("county").alias("county_fips"),
        F.when(F.col("industry_code") == TOTAL_CODE_RAW, F.lit(ALL_INDUSTRIES))
        .otherwise(F.col("industry_code"))
        .alias("naics"),
        F.col("nestab").alias("prop"),
        F.col("nrcptot").alias("inc"),
        F.col("nestab_f").alias("f_prop"),
        F.col("nrcptot_f").alias("f_inc"),
    ).withColumn("naics_year", edition_for_year("year", editions))
    levels = industry_levels(tree).withColumnRenamed("lvl", "_lvl")
    joined = coded.join(levels, ["naics_year", "naics"], "left")
    return joined.select(
        "year",
        "county_fips",
        "naics",
        F.when(F.col("naics") == ALL_INDUSTRIES, F.lit(0)).otherwise(F.col("_lvl")).cast("int").alias("lvl"),
        "prop",
        "inc",
        "f_prop",
        "f_inc",
    )


def nonemployer_area_rollup(county_rows: DataFrame, membership: DataFrame, levels: Iterable[int] = (0, 2, 3)) -> DataFrame:
    """Sum proprietors and receipts by year, area and level; count non-null flags.

    A county with no area gives a null area.  The membership bridge is
    broadcast.
    """
    kept = county_rows.where(F.col("lvl").isin(*list(levels)))
    joined = kept.join(membership.select("county_fips", "area_type", "area_id"), "county_fips", "left")
    return joined.groupBy(*CELL_KEY).agg(
        F.sum("prop").alias("prop"),
        F.sum("inc").alias("inc"),
        F.count("f_prop").alias("f_prop"),
        F.count("f_inc").alias("f_inc"),
    )


def growth_rate(area_cells: DataFrame, max_level: int = 3) -> DataFrame:
    """Year-over-year change of payroll jobs per area and industry.

    ``ws_change = (ws - previous) / previous`` where previous is the preceding
    row of the same (area_type, area_id, lvl, naics) by year, even across a
    skipped year; 0 for the first row, a zero previous, or a null value.
    """
    cells = area_cells.where(F.col("lvl") <= max_level).select(
        "year", "area_type", "area_id", "lvl", "naics", F.col("employment").alias("ws")
    )
    w = Window.partitionBy("area_type", "area_id", "lvl", "naics").orderBy("year")
    prev = F.lag("ws").over(w)
    change = F.when(prev == 0, F.lit(0.0)).otherwise((F.col("ws") - prev) / prev)
    return cells.withColumn("ws_change", F.coalesce(change, F.lit(0.0)))


def _nowcast_step(base: DataFrame, growth: DataFrame) -> DataFrame:
    """Cells of year t+1 from the non-total cells of year t (``base``), scaled by 1 + g.

    g is the payroll growth of the same area and code for year t+1 (0 when
    absent); the all-industry total is rebuilt as the sum of level 2.
    """
    g = growth.groupBy("year", "area_type", "area_id", "naics").agg(F.max("ws_change").alias("_g"))
    advanced = (
        base.where(F.col("naics") != ALL_INDUSTRIES)
        .withColumn("year", F.col("year") + 1)
        .join(g, ["year", "area_type", "area_id", "naics"], "left")
        .withColumn("_f", F.lit(1.0) + F.coalesce(F.col("_g"), F.lit(0.0)))
        .select(
            *CELL_KEY,
            (F.col("prop").cast("double") * F.col("_f")).alias("prop"),
            (F.col("inc").cast("double") * F.col("_f")).alias("inc"),
            "f_prop",
            "f_inc",
        )
    )
    level2 = F.col("lvl") == 2
    totals = advanced.groupBy("year", "area_type", "area_id").agg(
        F.lit(0).alias("lvl"),
        F.lit(ALL_INDUSTRIES).alias("naics"),
        F.coalesce(F.sum(F.when(level2, F.col("prop"))), F.lit(0.0)).alias("prop"),
        F.coalesce(F.sum(F.when(level2, F.col("inc"))), F.lit(0.0)).alias("inc"),
        F.lit(None).cast("long").alias("f_prop"),
        F.lit(None).cast("long").alias("f_inc"),
    )
    return advanced.unionByName(totals)


def _as_double(cells: DataFrame) -> DataFrame:
    return cells.select(
        *CELL_KEY, F.col("prop").cast("double").alias("prop"), F.col("inc").cast("double").alias("inc"), "f_prop", "f_inc"
    )


def nowcast_proprietors(prop_cells: DataFrame, growth: DataFrame) -> DataFrame:
    """Proprietor cells plus one year past the latest release, advanced by payroll growth.

    The latest year is found with a one-row aggregate that is joined back
    (a broadcast), never collected into a driver loop.
    """
    cells = _as_double(prop_cells)
    latest = cells.agg(F.max("year").alias("year"))
    base = cells.join(F.broadcast(latest), "year", "left_semi")
    return cells.unionByName(_nowcast_step(base, growth))


def nowcast_backtest(prop_cells: DataFrame, growth: DataFrame) -> DataFrame:
    """What the nowcast would have given for each released year, beside the released count and no growth.

    Every year whose previous year was released too is nowcast in one pass.
    The three figures of a cell meet in a ``groupBy``, which also matches null areas.
    """
    cells = _as_double(prop_cells)
    next_year = cells.withColumn("year", F.col("year") + 1)
    tested = cells.select("year").distinct().join(next_year.select("year").distinct(), "year")

    def figure(df: DataFrame, name: str) -> DataFrame:
        return df.select(*CELL_KEY, F.lit(name).alias("figure"), "prop")

    figures = figure(_nowcast_step(cells, growth), "nowcast").unionByName(figure(cells, "actual"))
    figures = figures.unionByName(figure(next_year, "unchanged")).join(tested, "year", "left_semi")
    names = ["nowcast", "actual", "unchanged"]
    by_cell = figures.groupBy(*CELL_KEY).agg(
        *[F.max(F.when(F.col("figure") == n, F.col("prop"))).alias(n) for n in names],
        F.count_if(F.col("figure") != "unchanged").alias("found"),
    )
    return by_cell.where(F.col("found") > 0).select(
        *CELL_KEY, *names, (F.col("nowcast") - F.col("actual")).alias("error"),
        (F.col("unchanged") - F.col("actual")).alias("error_unchanged"),
    )


def nowcast_proprietors_to_latest(
    prop_cells: DataFrame,
    growth: DataFrame,
    last_prop_year: int,
    last_payroll_year: int,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint(),
) -> DataFrame:
    """Advance year by year from the latest proprietor year to the latest payroll year.

    Each step is made from the previous step's cells exactly as the one-year
    nowcast makes it; ``keep`` materializes every step (a reliable checkpoint
    by default) so the plan stays flat however many years are bridged.
    """
    cells = _as_double(prop_cells)
    steps = [cells]
    current = cells.where(F.col("year") == last_prop_year)
    for _ in range(last_prop_year + 1, last_payroll_year + 1):
        current = keep(_nowcast_step(current, growth))
        steps.append(current)
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


COMBINED_COLUMNS = [
    "year", "lvl", "area_type", "area_id", "naics", "ws", "incws", "largest_firm", "firmws", "prop", "incp",
    "jobs", "inc", "firms", "f_prop", "f_inc",
]


def combine_job_sources(area_cells: DataFrame, prop_cells: DataFrame, receipts_scale: float = 1.0) -> DataFrame:
    """Payroll plus proprietor cells: total jobs, income and firms.

    Proprietor cells count when ``prop + inc > 0`` and their year occurs among
    payroll cells (a semi join against the distinct payroll years).  Keys
    match null-safely in a full outer join; missing measures become 0 and
    flags stay null.  ``receipts_scale`` converts receipts to the payroll
    wage unit before adding (1 keeps them as landed).
    """
    pay = area_cells.select(
        "year", "lvl", "area_type", "area_id", "naics",
        F.col("employment").alias("ws"),
        F.col("wages").alias("incws"),
        "largest_firm",
        F.col("total_firms").alias("firmws"),
    )
    years = area_cells.select("year").distinct()
    props = (
        prop_cells.where((F.col("prop") + F.col("inc")) > 0)
        .join(years, "year", "left_semi")
        .select("year", "lvl", "area_type", "area_id", "naics", "prop",
                (F.col("inc") * F.lit(receipts_scale)).alias("incp"), "f_prop", "f_inc")
    )
    key = ["year", "lvl", "area_type", "area_id", "naics"]
    p, q = pay.alias("p"), props.alias("q")
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"q.{k}")) for k in key]
    joined = p.join(q, cond, "full_outer")
    zero = F.lit(0)
    out = joined.select(
        *[F.coalesce(F.col(f"p.{k}"), F.col(f"q.{k}")).alias(k) for k in key],
        F.coalesce("p.ws", zero.cast("long")).alias("ws"),
        F.coalesce("p.incws", zero.cast("double")).alias("incws"),
        F.coalesce("p.largest_firm", zero.cast("long")).alias("largest_firm"),
        F.coalesce("p.firmws", zero.cast("long")).alias("firmws"),
        F.coalesce(F.col("q.prop").cast("double"), zero.cast("double")).alias("prop"),
        F.coalesce(F.col("q.incp").cast("double"), zero.cast("double")).alias("incp"),
        F.col("q.f_prop").alias("f_prop"),
        F.col("q.f_inc").alias("f_inc"),
    )
    return out.select(
        *key, "ws", "incws", "largest_firm", "firmws", "prop", "incp",
        (F.col("ws") + F.col("prop")).alias("jobs"),
        (F.col("incws") + F.col("incp")).alias("inc"),
        (F.col("firmws") + F.col("prop")).alias("firms"),
        "f_prop", "f_inc",
    )


def region_rollup(combined: DataFrame, membership: DataFrame, county_type: str = "county", region_type: str = "region") -> DataFrame:
    """Roll combined county cells up to regions: sums of the additive measures, max of the largest firm."""
    counties = combined.where(F.col("area_type") == county_type).withColumn(
        "county_fips", F.substring(F.col("area_id"), -3, 3)
    )
    regions = membership.where(F.col("area_type") == region_type).select(
        "county_fips", F.col("area_id").alias("_region")
    )
    joined = counties.join(regions, "county_fips", "inner")
    sums = ["ws", "incws", "firmws", "prop", "incp", "jobs", "inc", "firms"]
    return joined.groupBy("year", "lvl", F.col("_region").alias("area_id"), "naics").agg(
        *[F.sum(F.col(c).cast("double")).alias(c) for c in sums],
        F.max("largest_firm").alias("largest_firm"),
    )
