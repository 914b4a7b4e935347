"""Forecast inputs: the jobs matrix, indicator series and the demographic and commuting drivers.

The reshaping to wide form (one column per year) is a ``pivot`` with an
explicit list of years, so Spark does not need an extra pass to discover
the headers and the schema is stable.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcells.operators.frames import to_wide

# Measures spread into one series each, in output order.
JOB_MEASURES = ["jobs", "ws", "inc", "incws", "incp", "prop"]

# Industries whose series are also summed into the trade, transport and utilities composite.
TTU_MEMBERS = ["tradewh", "traderet", "transware", "util"]
TTU_LABEL, TTU_CODE = "ttu", "200"
GOVERNMENT_CODE = "100"

DEFAULT_YEARS = list(range(2001, 2025))

# Left-closed age bands [lower, next lower) and their names; the last is open-ended.
AGE_BANDS = [
    ("pop04", 0), ("pop419", 4), ("pop1924", 19), ("pop2444", 24),
    ("pop4464", 44), ("pop6474", 64), ("pop7484", 74), ("pop84", 84),
]

# County labour market measures: series digit and variable name.
LABOUR_MEASURES = [("3", "ur"), ("4", "unem"), ("5", "empl")]

CURRENT_RELEASE_END = "9999-12-31"


def ownership_view(combined: DataFrame) -> DataFrame:
    """Combined cells as (naics, own_code): the total is ownership 0, level-2 '01'-'03' are
    government ownerships 1-3 under '10', other level-2 cells are private; other levels drop."""
    lvl, naics = F.col("lvl"), F.col("naics")
    total = (lvl == 0) & (naics == "10")
    gov = (lvl == 2) & naics.isin("01", "02", "03")
    return combined.where(total | (lvl == 2)).select(
        "*",
        F.when(total, F.lit("0")).when(gov, F.substring(naics, 2, 1)).otherwise(F.lit("5")).alias("own_code"),
        F.when(gov, F.lit("10")).otherwise(naics).alias("_naics"),
    ).drop("naics").withColumnRenamed("_naics", "naics")


def area_label(area_type: F.Column, area_id: F.Column, state_label: str = "qx") -> F.Column:
    """Short area label in variable names: the state label, 'c' + county code, else the id in lower case."""
    return (
        F.when(area_type == "state", F.lit(state_label))
        .when(area_type == "county", F.concat(F.lit("c"), F.substring(area_id, -3, 3)))
        .otherwise(F.lower(area_id))
    )


def forecast_jobs_matrix(
    combined: DataFrame,
    labels: DataFrame,
    years: Sequence[int] = DEFAULT_YEARS,
    state_label: str = "qx",
) -> DataFrame:
    """One row per (area, measure_industry_area series, code) with one column per year.

    Cells are labelled through the industry crosswalk on (naics, own_code)
    (a broadcast of a fixed-size table; one copy per matching label),
    government codes become '100', each cell gives six measure values, and
    the trade, transport and utilities members are also copied into the
    'ttu' composite.  A year column holds the sum of its values (0 if all
    null, null if there are none).
    """
    lab = labels.where(F.col("ind").isNotNull()).select("naics", "own_code", "ind")
    cells = ownership_view(combined).join(lab, ["naics", "own_code"], "inner")
    cells = cells.withColumn(
        "naics", F.when(F.col("own_code").isin("1", "2", "3"), F.lit(GOVERNMENT_CODE)).otherwise(F.col("naics"))
    )
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in JOB_MEASURES])
    long = cells.select("area_type", "area_id", "year", "naics", "ind", F.explode(measures).alias("_m")).select(
        "area_type", "area_id", "year", "naics", "ind", "_m.measure", "_m.value"
    )
    composite = long.where(F.col("ind").isin(*TTU_MEMBERS)).withColumn("ind", F.lit(TTU_LABEL)).withColumn(
        "naics", F.lit(TTU_CODE)
    )
    both = long.unionByName(composite).withColumn(
        "var",
        F.concat_ws("_", "measure", "ind", area_label(F.col("area_type"), F.col("area_id"), state_label)),
    )
    wide = (
        both.groupBy("area_type", "area_id", "var", "naics")
        .pivot("year", list(years))
        .agg(F.coalesce(F.sum("value"), F.lit(0.0)))
    )
    return wide.select(
        "area_type", "area_id", "var", "naics", *[F.col(str(y)).cast("double").alias(str(y)) for y in years]
    )


def _sum_unless_null(col: str) -> F.Column:
    """Sum that is null when any summed value is null (and when there is nothing to sum)."""
    return F.when(F.count(F.lit(1)) == F.count(F.col(col)), F.sum(col))


def age_band(age: F.Column, bands: Sequence[tuple[str, int]] = AGE_BANDS) -> F.Column:
    """Name of the left-closed band holding ``age`` (null below the first lower bound)."""
    expr = F.lit(None).cast("string")
    for name, lower in bands:
        expr = F.when(age >= F.lit(lower), F.lit(name)).otherwise(expr)
    return expr


def population_by_age_band(pop: DataFrame, bands: Sequence[tuple[str, int]] = AGE_BANDS, county: int = 0) -> DataFrame:
    """Statewide population by age band, one column per band; a band is null if any value is null."""
    rows = pop.where(F.col("countyfips") == county).withColumn("band", age_band(F.col("age"), bands))
    names = [n for n, _ in bands]
    return rows.groupBy("year").pivot("band", names).agg(_sum_unless_null("totalpopulation"))


def demographic_components(demo: DataFrame, county: int = 0) -> DataFrame:
    """Births, deaths, migration, population, households and housing units per year.

    Estimates win; projections fill years without an estimate and carry no housing units.
    """
    rows = demo.where(F.col("countyfips") == county)
    est = rows.where(F.col("datatype") == "Estimate")
    proj = rows.where(F.col("datatype") == "Projection").join(est.select("year"), "year", "left_anti")

    def shaped(df: DataFrame, hu: F.Column) -> DataFrame:
        return df.select(
            "year", "births", "deaths", "netmig", F.col("totalpopulation").alias("poptot"),
            F.col("households").alias("hh"), hu.alias("hu"),
        )

    return shaped(est, F.col("totalhousingunits")).unionByName(shaped(proj, F.lit(None).cast("double")))


def participation(flows: DataFrame, state_fips: str = "59", county: int = 0) -> DataFrame:
    """Labour force, civilian non-institutional population 16+ and their ratio per year."""
    rows = flows.where((F.col("state_fips") == state_fips) & (F.col("countyfips") == county))
    agg = rows.groupBy("year").agg(
        _sum_unless_null("laborforce").alias("lf"), _sum_unless_null("cni_pop_16pl").alias("cni16")
    )
    return agg.withColumn("lfpr", F.try_divide(F.col("lf"), F.col("cni16")))


DEMOGRAPHIC_VARS = [n for n, _ in AGE_BANDS] + ["births", "deaths", "netmig", "hh", "hu", "poptot", "lf", "cni16", "lfpr"]


def demographic_drivers(
    pop: DataFrame, demo: DataFrame, flows: DataFrame, state_fips: str = "59", state_label: str = "qx"
) -> DataFrame:
    """One row per population year: age bands, components of change, households and participation."""
    bands = population_by_age_band(pop)
    out = bands.join(demographic_components(demo), "year", "left").join(participation(flows, state_fips), "year", "left")
    return out.select(
        "year", *[F.col(v).cast("double").alias(f"demo_{v}_{state_label}") for v in DEMOGRAPHIC_VARS]
    )


def commuting_drivers(flows: DataFrame, state_fips: str = "59", state_label: str = "qx") -> DataFrame:
    """Net commuters (county rows) and all jobs per primary job (state row) per year."""
    rows = flows.where(F.col("state_fips") == state_fips)
    county_rows, state_row = F.col("countyfips") != 0, F.col("countyfips") == 0
    agg = rows.groupBy("year").agg(
        F.coalesce(F.sum(F.when(county_rows, F.col("net_commute"))), F.lit(0)).cast("long").alias(f"lehd_commute_{state_label}"),
        F.try_divide(
            F.sum(F.when(state_row, F.col("all_jobs"))).cast("double"),
            F.sum(F.when(state_row, F.col("primary_jobs"))).cast("double"),
        ).alias(f"lehd_mjhr_{state_label}"),
        F.count(F.coalesce("net_commute", "primary_jobs", "all_jobs")).alias("_n"),
    )
    return agg.where(F.col("_n") > 0).drop("_n")


def series_id_grid(membership: DataFrame, state_fips: str = "59", measures: Sequence[tuple[str, str]] = LABOUR_MEASURES) -> DataFrame:
    """County labour market series ids: every county with each measure (an explode, not a join)."""
    counties = membership.where(F.col("area_type") == "county").select("county_fips").distinct()
    m = F.array(*[F.struct(F.lit(d).alias("fred_id_num"), F.lit(v).alias("var")) for d, v in measures])
    grid = counties.select("county_fips", F.explode(m).alias("_m")).select("county_fips", "_m.fred_id_num", "_m.var")
    return grid.withColumn(
        "fred_series",
        F.concat(F.lit("LAUCN"), F.lit(state_fips), F.col("county_fips"), F.lit("000000000"), F.col("fred_id_num"), F.lit("A")),
    )


def current_release(obs: DataFrame) -> DataFrame:
    """Observations of the current release only (open-ended release window)."""
    return obs.where(F.col("realtime_end") == F.to_date(F.lit(CURRENT_RELEASE_END)))


def county_labour_series(grid: DataFrame, obs: DataFrame, since: int = 1990) -> DataFrame:
    """Yearly means of the county labour observations of each grid series, from ``since``."""
    laus = current_release(obs.where(F.col("source") == "laus"))
    joined = laus.join(grid.select("county_fips", "var", F.col("fred_series").alias("series_id")), "series_id")
    yearly = joined.withColumn("year", F.year("date")).where(F.col("year") >= since)
    return yearly.groupBy("county_fips", "var", "year").agg(F.avg("value").alias("value"))


def area_labour_rates(series: DataFrame, areas: DataFrame, area_types: Sequence[str] = ("region", "metro", "state")) -> DataFrame:
    """Unemployed, employed and the unemployment rate of larger areas, from the sums of their counties.

    ``series`` is the yearly county labour series.  A county counts in a year
    for which both of its measures are known.
    """
    measures = [F.max(F.when(F.col("var") == v, F.col("value"))).alias(v) for v in ("unem", "empl")]
    counties = series.groupBy("county_fips", "year").agg(*measures).dropna(subset=["unem", "empl"])
    larger = areas.where(F.col("area_type").isin(*area_types)).select("county_fips", "area_type", "area_id")
    sums = counties.join(larger, "county_fips").groupBy("area_type", "area_id", "year").agg(
        F.count(F.lit(1)).alias("counties"), F.sum("unem").alias("unem"), F.sum("empl").alias("empl")
    )
    return sums.withColumn("ur", F.try_divide(100 * F.col("unem"), F.col("unem") + F.col("empl")))


MIN_OBSERVATIONS = {"macro": 12, "vendor": 4}


def annual_average(obs: DataFrame, min_obs: dict[str, int] = MIN_OBSERVATIONS) -> DataFrame:
    """Annual means dated 1 January; null when a year has fewer non-null values than its source needs."""
    rows = current_release(obs.where(F.col("source").isin(*min_obs.keys())))
    need = F.lit(None).cast("int")
    for src, n in min_obs.items():
        need = F.when(F.col("source") == src, F.lit(n)).otherwise(need)
    agg = rows.groupBy("source", "series_id", F.year("date").alias("_y")).agg(
        F.count("value").alias("n_obs"), F.avg("value").alias("_mean")
    )
    return agg.select(
        "source", "series_id", F.make_date(F.col("_y"), F.lit(1), F.lit(1)).alias("date"), "n_obs",
        F.when(F.col("n_obs") >= need, F.col("_mean")).alias("value"),
    )


def label_series(series: DataFrame, labels: DataFrame, since: int = 1990) -> DataFrame:
    """Attach variable names to source series (one row per matching label), from ``since`` on.

    Series without a variable name but with an industry label are named
    ``jobs_<ind>_us``.
    """
    lab = labels.where(F.col("series_id").isNotNull()).select(
        "series_id",
        F.coalesce(F.col("var"), F.when(F.col("ind").isNotNull(), F.concat(F.lit("jobs_"), F.col("ind"), F.lit("_us")))).alias("var"),
    ).where(F.col("var").isNotNull()).distinct()
    return series.join(lab, "series_id", "inner").where(F.year("date") >= since)


def indicator_matrix(labelled: DataFrame, dates: Iterable, id_cols: Sequence[str] = ("source", "series_id", "var")) -> DataFrame:
    """One row per labelled series, one column per date (given explicitly, as yyyy-MM-dd).

    Two values for one series and date are refused.
    """
    keyed = labelled.select(*id_cols, F.date_format("date", "yyyy-MM-dd").alias("date"), "value")
    return to_wide(keyed, id_cols, "date", "value", [str(d) for d in dates])


def forecast_revisions(releases: DataFrame) -> DataFrame:
    """Every released value beside the one that the release before gave for the same series and period.

    ``releases`` has ``series_id, date, realtime_start, value``.  A prior value
    counts even when it is null; copies of a row share their prior release.
    """
    period = Window.partitionBy("series_id", "date")
    earlier = period.orderBy(F.unix_date("realtime_start")).rangeBetween(Window.unboundedPreceding, -1)
    prior = F.last(F.struct("realtime_start", "value")).over(earlier)
    rows = releases.withColumn("prior", prior).withColumn("latest", F.col("realtime_start") == F.max("realtime_start").over(period))
    revision = F.col("value") - F.col("prior.value")
    return rows.select(
        "series_id", "date", F.col("realtime_start").alias("vintage"), "value", F.col("prior.realtime_start").alias("prior_vintage"),
        F.col("prior.value").alias("prior_value"), revision.alias("revision"),
        F.try_divide(revision, F.col("prior.value")).alias("revision_rate"), "latest",
    )
