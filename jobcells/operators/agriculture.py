"""Farm jobs from the five-yearly farm census: operators, hired workers, interpolation.

Census counts exist only every five years, per county.  Each county's
series is short (a few census years), so the annual panel is built by
exploding a year range per county and filling it with window functions
partitioned by county; nothing crosses counties.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcells.functions.columns import parse_withheld_number

WITHHELD = "(D)"
STATE_COUNTY = "000"

# Statewide row text that identifies the principal farm operator count in each census year.
STATE_OPERATOR_TEXT = {
    2007: "OPERATORS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF OPERATORS",
    2012: "OPERATORS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF OPERATORS",
    2017: "PRODUCERS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF PRODUCERS",
    2022: "PRODUCERS, PRIMARY OCCUPATION, FARMING - NUMBER OF PRODUCERS",
}

MAX_GAP = 24
PANEL_YEARS = (2001, 2024)


def state_rows_as_county(df: DataFrame) -> DataFrame:
    """Statewide rows get county code '000'; other codes are kept (nulls stay null)."""
    return df.withColumn(
        "COUNTY_CODE",
        F.when(F.col("AGG_LEVEL_DESC") == "STATE", F.lit(STATE_COUNTY)).otherwise(F.col("COUNTY_CODE")),
    )


def farm_operators(census: DataFrame, state_text: dict[int, str] = STATE_OPERATOR_TEXT) -> DataFrame:
    """Counts of operators or producers whose primary occupation is farming.

    2017 rows of the 'PRODUCERS' commodity are left out; statewide rows must
    carry the year's statewide text where one is defined; rows without a
    county code drop.
    """
    kept = census.where(
        F.col("SHORT_DESC").contains("PRIMARY OCCUPATION, FARMING")
        & F.col("CLASS_DESC").contains("ALL")
        & F.col("DOMAIN_DESC").contains("TOTAL")
        & ~((F.col("YEAR") == 2017) & (F.col("COMMODITY_DESC") == "PRODUCERS"))
    )
    coded = state_rows_as_county(kept)
    expected = F.lit(None).cast("string")
    for year, text in state_text.items():
        expected = F.when(F.col("YEAR") == year, F.lit(text)).otherwise(expected)
    state_ok = expected.isNull() | (F.col("SHORT_DESC") == expected)
    return coded.where(F.col("COUNTY_CODE").isNotNull() & ((F.col("COUNTY_CODE") != STATE_COUNTY) | state_ok))


def farm_workers(census: DataFrame) -> DataFrame:
    """Counts of hired workers employed 150 days or more ('GT 150' or 'GE 150' classes)."""
    kept = census.where(
        (F.col("SECTOR_DESC") == "ECONOMICS")
        & (F.col("GROUP_DESC") == "EXPENSES")
        & (F.col("COMMODITY_DESC") == "LABOR")
        & (F.col("STATISTICCAT_DESC") == "WORKERS")
        & (F.col("DOMAIN_DESC") == "TOTAL")
        & (F.col("UNIT_DESC") == "NUMBER")
        & (F.col("CLASS_DESC").contains("GT 150") | F.col("CLASS_DESC").contains("GE 150"))
    )
    return state_rows_as_county(kept)


def with_value_number(census: DataFrame, value: str = "VALUE") -> DataFrame:
    """Adds ``value_num``: withheld '(D)' is null, commas are removed, non-numbers are null."""
    return census.withColumn("value_num", parse_withheld_number(value, WITHHELD))


def withheld_as_zero(value: str = "VALUE") -> F.Column:
    """The parsed count, with withheld values counted as 0."""
    return F.when(F.col(value) == WITHHELD, F.lit(0.0)).otherwise(parse_withheld_number(value, WITHHELD))


def census_years(census: DataFrame) -> list[int]:
    """Distinct census years (a handful; collected to build each key's period list)."""
    return sorted(r[0] for r in census.select("YEAR").distinct().collect() if r[0] is not None)


def complete_panel(operators: DataFrame, periods: Iterable[int]) -> DataFrame:
    """Every (county code, county name) key in every period, with the matching observations.

    Keys take the period list as an exploded array (not a join against a
    period table); observations attach with a null-safe left join.
    """
    keys = operators.select("COUNTY_CODE", "COUNTY_NAME").distinct()
    grid = keys.withColumn("YEAR", F.explode(F.array(*[F.lit(int(p)) for p in periods])))
    obs = operators.select(
        F.col("COUNTY_CODE").alias("_c"), F.col("COUNTY_NAME").alias("_n"), F.col("YEAR").alias("_y"),
        "SHORT_DESC", parse_withheld_number("VALUE", WITHHELD).alias("prop"),
    )
    cond = [grid["COUNTY_CODE"].eqNullSafe(obs["_c"]), grid["COUNTY_NAME"].eqNullSafe(obs["_n"]), grid["YEAR"] == obs["_y"]]
    return grid.join(obs, cond, "left").select("YEAR", "COUNTY_CODE", "COUNTY_NAME", "SHORT_DESC", "prop")


def worker_counts(workers: DataFrame) -> DataFrame:
    """Hired workers per county code and census year; withheld counts as 0, null codes excluded."""
    return (
        workers.where(F.col("COUNTY_CODE").isNotNull())
        .groupBy(F.col("COUNTY_CODE").alias("county_code"), F.col("YEAR").alias("year"))
        .agg(F.sum(withheld_as_zero()).alias("workers"))
    )


def annual_panel(series: DataFrame, value: str, years: tuple[int, int] = PANEL_YEARS) -> DataFrame:
    """Each county of ``series`` with every year of the panel range, observations attached.

    ``_obs`` marks observed (census) years.  Observation years outside the
    range are kept so they can anchor an interpolation; callers filter to
    the range afterwards.
    """
    lo, hi = years
    counties = series.select("county_code").distinct()
    grid = counties.select("county_code", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("year"))
    obs = series.select("county_code", "year", value, F.lit(True).alias("_obs"))
    return (
        grid.unionByName(series.select("county_code", "year"))
        .distinct()
        .join(obs, ["county_code", "year"], "left")
        .select("county_code", "year", value, F.coalesce("_obs", F.lit(False)).alias("_obs"))
    )


def interpolate_linear(panel: DataFrame, value: str, max_gap: int = MAX_GAP) -> DataFrame:
    """Straight-line values between the nearest earlier and later census years of each county.

    Census years (``_obs``) keep their value; other years lie on the line
    between their neighbouring census years when those are at most
    ``max_gap`` years apart; years before the first or after the last census
    year stay null.
    """
    w_back = Window.partitionBy("county_code").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    w_fwd = Window.partitionBy("county_code").orderBy("year").rowsBetween(1, Window.unboundedFollowing)
    obs_year = F.when(F.col("_obs"), F.col("year"))
    prev_y = F.max(obs_year).over(w_back)
    next_y = F.min(obs_year).over(w_fwd)
    prev_v = F.max_by(F.when(F.col("_obs"), F.col(value)), obs_year).over(w_back)
    next_v = F.min_by(F.when(F.col("_obs"), F.col(value)), obs_year).over(w_fwd)
    df = panel.select("*", prev_y.alias("_py"), prev_v.alias("_pv"), next_y.alias("_ny"), next_v.alias("_nv"))
    between = (
        F.col("_pv")
        + (F.col("_nv") - F.col("_pv")) * (F.col("year") - F.col("_py")).cast("double") / (F.col("_ny") - F.col("_py"))
    )
    filled = F.when(F.col("_obs"), F.col(value)).when((F.col("_ny") - F.col("_py")) <= max_gap, between)
    return df.select("county_code", "year", filled.alias(value))


def fill_down_up(panel: DataFrame, value: str) -> DataFrame:
    """Null years take the nearest earlier value of the same county, else the nearest later one."""
    w_back = Window.partitionBy("county_code").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    w_fwd = Window.partitionBy("county_code").orderBy("year").rowsBetween(0, Window.unboundedFollowing)
    filled = F.coalesce(
        F.col(value), F.last(F.col(value), ignorenulls=True).over(w_back), F.first(F.col(value), ignorenulls=True).over(w_fwd)
    )
    return panel.select("county_code", "year", filled.alias(value))


def in_years(df: DataFrame, years: tuple[int, int] = PANEL_YEARS) -> DataFrame:
    lo, hi = years
    return df.where(F.col("year").between(lo, hi))


def operator_counts(operators: DataFrame) -> DataFrame:
    """Farm operators per county code and census year; withheld counts as 0."""
    return operators.groupBy(F.col("COUNTY_CODE").alias("county_code"), F.col("YEAR").alias("year")).agg(
        F.sum(withheld_as_zero()).alias("operators")
    )


def farm_employment(census: DataFrame, years: tuple[int, int] = PANEL_YEARS, max_gap: int = MAX_GAP) -> DataFrame:
    """Annual farm jobs per county: operators plus hired workers at each census, interpolated
    linearly between census years and carried flat before the first and after the last."""
    ops = operator_counts(farm_operators(census))
    wrk = worker_counts(farm_workers(census))
    census_jobs = ops.join(wrk, ["county_code", "year"], "full_outer").select(
        "county_code",
        "year",
        F.coalesce("operators", F.lit(0.0)).alias("operators"),
        F.coalesce("workers", F.lit(0.0)).alias("workers"),
    ).withColumn("farm_jobs", F.col("operators") + F.col("workers"))
    panel = annual_panel(census_jobs, "farm_jobs", years)
    filled = fill_down_up(interpolate_linear(panel, "farm_jobs", max_gap), "farm_jobs")
    return in_years(filled, years)


def add_farm_jobs(combined: DataFrame, farm: DataFrame, membership: DataFrame, farm_code: str = "11") -> DataFrame:
    """Add farm jobs to the agriculture sector cells; every other cell gets 0.

    County areas take their county's farm jobs, the state its statewide
    count, and regions and metros the sum over member counties.  An area with
    farm jobs but no agriculture cell gets one, whose other measures are 0
    and whose flags are null.
    """
    counties = farm.where(F.col("county_code") != STATE_COUNTY)
    state = farm.where(F.col("county_code") == STATE_COUNTY)
    sub_state = (
        counties.join(
            membership.where(F.col("area_type") != "state"),
            counties["county_code"] == membership["county_fips"],
        )
        .groupBy("year", "area_type", "area_id")
        .agg(F.sum("farm_jobs").alias("ag_jobs"))
    )
    state_areas = (
        membership.where(F.col("area_type") == "state")
        .select("area_type", "area_id")
        .distinct()
        .withColumn("county_code", F.lit(STATE_COUNTY))
    )
    whole_state = state.join(state_areas, "county_code").select(
        "year", "area_type", "area_id", F.col("farm_jobs").alias("ag_jobs")
    )
    ag = sub_state.unionByName(whole_state).withColumn("naics", F.lit(farm_code)).withColumn("lvl", F.lit(2))
    key = ["year", "lvl", "area_type", "area_id", "naics"]
    measures = [c for c in combined.columns if c not in [*key, "f_prop", "f_inc"]]
    out = combined.join(ag.where("ag_jobs > 0"), key, "full_outer").fillna(0, [*measures, "ag_jobs"])
    return out.withColumn("jobs", F.col("jobs") + F.col("ag_jobs"))
