"""Payroll (wage and salary) estimates: from quarterly establishment records to area cells.

The chain is

    current versions -> establishment years -> ownership cells -> county cells -> area cells

and each step is one aggregation.  The quarterly records are by far the
largest input.  Every step is an ordinary ``groupBy`` whose partial
aggregate runs map-side, so repeated copies of a record, or one county or
employer holding a large share of the rows, collapse to one row per task
before anything crosses the network.  Everything after the annual roll-up
works on aggregates that are orders of magnitude smaller.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobcells.functions.columns import (
    edition_for_year,
    establishment_id,
    government_code,
    half_even_count,
    monthly_jobs_share,
)

QUARTER_KEY = ["UI_ACCT_NUM", "RUN", "YEAR", "Quarter"]

# Industry levels of the hierarchy and the column holding each level's code.
LEVEL_COLUMNS = [
    (1, "supersector_code"),
    (2, "sector_code"),
    (3, "naics3_code"),
    (4, "naics4_code"),
    (5, "naics5_code"),
    (6, "naics6_code"),
]

ANCESTOR_COLUMNS = ["naics5_code", "naics4_code", "naics3_code", "sector_code", "supersector_code"]

ALL_INDUSTRIES = "10"
PRIVATE = "5"
TOTAL_OWNERSHIP = "0"


#: Rows of one establishment after another that a task sorts or adds up at once, about.
TASK_ROWS = 250_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which comes from ``rows`` rows, partitioned by ``keys`` so that more rows give more tasks, not larger ones."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // TASK_ROWS)), *keys)


def usable_quarter(quarter: str = "Quarter") -> F.Column:
    return F.col(quarter).isin(1, 2, 3, 4)


def usable_county(county: str = "CNTY") -> F.Column:
    """A county that can enter the estimates: not null and not the statewide '900'."""
    return F.col(county).isNotNull() & (F.col(county) != "900")


def clean_establishment_quarters(quarters: DataFrame) -> DataFrame:
    """Typed, filtered view of quarterly records (every landed row, repeats kept).

    Keeps quarters 1-4 outside county '900' (a null county fails too) and adds
    the establishment id, the quarter's mean monthly employment and its share
    of the annual average.
    """
    avg = monthly_jobs_share("M1EMP", "M2EMP", "M3EMP", divisor=3.0)
    return quarters.where(usable_quarter() & usable_county()).select(
        F.col("YEAR").alias("year"),
        F.col("Quarter").alias("qtr"),
        establishment_id("UI_ACCT_NUM", "RUN").alias("seasid"),
        "EIN", "UI_ACCT_NUM", "RUN", "LGLNM", "TRDNM", "PL_ADD1", "PL_ADD2", "PL_CITY", "PL_STATE", "PL_ZIP",
        "naics", "OWN_CODE",
        F.col("CNTY").alias("county_fips"),
        "LATITUDE", "LONGITUDE",
        F.col("M1EMP").alias("m1emp"),
        F.col("M2EMP").alias("m2emp"),
        F.col("M3EMP").alias("m3emp"),
        avg.alias("avg_emp"),
        (avg / F.lit(4.0)).alias("avg_emp_annual_share"),
        F.col("TOTAL_WAGES").alias("total_wages"),
        F.col("TAX_WAGES").alias("tax_wages"),
    )


# Columns the annual roll-up needs from a quarterly record.
ANNUAL_INPUT_COLUMNS = [
    "UI_ACCT_NUM", "RUN", "YEAR", "Quarter", "received_at", "naics", "OWN_CODE", "CNTY", "LGLNM", "TRDNM",
    "PL_ADD1", "PL_ADD2", "PL_CITY", "PL_STATE", "PL_ZIP", "M1EMP", "M2EMP", "M3EMP", "TOTAL_WAGES", "TAX_WAGES",
]


def current_quarter_versions(
    quarters: DataFrame, copartition: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """The latest-received row of each (account, unit, year, quarter); columns unchanged.

    Rows sharing a key and ``received_at`` are identical copies, so the choice
    is unique.  ``max_by`` keeps this an ordinary aggregation.  ``columns``
    narrows the rows first (the scan then reads only those columns).

    By default the aggregate runs map-side first, which collapses copies of a
    record before the shuffle.  ``copartition`` instead hash partitions the
    raw records on (establishment id, year), which lets the annual roll-up
    reuse the partitioning (one shuffle instead of two) but gives up that
    map-side collapse; use it only where copies are known to be few.
    """
    if columns is not None:
        quarters = quarters.select(*columns)
    cols = quarters.columns
    others = [c for c in cols if c not in QUARTER_KEY]
    df = quarters.withColumn("_seasid", establishment_id("UI_ACCT_NUM", "RUN"))
    if copartition:
        df = df.repartition("_seasid", "YEAR")
    latest = df.groupBy("_seasid", *QUARTER_KEY).agg(
        F.max_by(F.struct(*others), "received_at").alias("_row")
    )
    return latest.select("_seasid", *QUARTER_KEY, "_row.*")


def annualize_quarters(current: DataFrame, any_county: bool = False) -> DataFrame:
    """Establishment years from current quarter versions.

    Keeps quarters 1-4 with a usable county (or ``any_county``), then per (year, establishment id,
    6-digit code, ownership, county): employment is the null-skipping sum of
    each quarter's (m1 + m2 + m3) / 12 (a quarter with a null month adds
    nothing), wages are null-skipping sums, and name and address come from
    the earliest quarter.
    """
    if "_seasid" not in current.columns:
        current = current.withColumn("_seasid", establishment_id("UI_ACCT_NUM", "RUN"))
    kept = current.where(usable_quarter() if any_county else usable_quarter() & usable_county())
    first_row = F.struct(
        F.col("LGLNM").alias("lglname"),
        F.col("TRDNM").alias("trdname"),
        F.concat_ws(", ", "PL_ADD1", "PL_ADD2").alias("pl_add"),
        F.col("PL_CITY").alias("pl_city"),
        F.col("PL_STATE").alias("pl_state"),
        F.col("PL_ZIP").alias("pl_zip"),
    )
    grouped = kept.groupBy(
        F.col("YEAR").alias("year"),
        F.col("_seasid").alias("seasid"),
        F.col("naics").alias("naics6_code"),
        F.col("OWN_CODE").alias("own_code"),
        F.col("CNTY").alias("county_fips"),
    ).agg(
        F.min_by(first_row, "Quarter").alias("_first"),
        F.sum(monthly_jobs_share("M1EMP", "M2EMP", "M3EMP")).alias("avg_emp_annual"),
        F.sum("TOTAL_WAGES").alias("tot_wages_annual"),
        F.sum("TAX_WAGES").alias("tax_wages_annual"),
    )
    return grouped.select(
        "year", "seasid", "naics6_code", "own_code", "county_fips",
        "_first.lglname", "_first.trdname", "_first.pl_add", "_first.pl_city", "_first.pl_state", "_first.pl_zip",
        "avg_emp_annual", "tot_wages_annual", "tax_wages_annual",
    )


def legacy_establishment_years(legacy: DataFrame) -> DataFrame:
    """The pre-quarterly annual file in the establishment-year layout (no taxable wages)."""
    return legacy.select(
        "year",
        F.col("equisesakey").alias("seasid"),
        F.col("naics").alias("naics6_code"),
        "own_code",
        F.col("cnty").alias("county_fips"),
        "lglname",
        "trdname",
        F.col("pl_add1").alias("pl_add"),
        "pl_city",
        "pl_state",
        "pl_zip",
        F.col("avg_emp").alias("avg_emp_annual"),
        F.col("total_wages").alias("tot_wages_annual"),
        F.lit(None).cast("double").alias("tax_wages_annual"),
    )


def stack_establishment_eras(
    quarterly_years: DataFrame, legacy_years: DataFrame, copartition: bool = False
) -> DataFrame:
    """Union of the two eras; rows identical in every column appear once.

    With ``copartition`` the legacy rows are hash partitioned on (id, year)
    like the quarterly establishment years, so the union keeps that
    partitioning and the distinct needs no shuffle of its own.
    """
    if copartition:
        legacy_years = legacy_years.repartition("seasid", "year")
    return quarterly_years.unionByName(legacy_years).distinct()


def digest_names(quarters: DataFrame, legacy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both eras with a digest of the names and address in place of them, for results that show neither.

    Establishment years that differ only there stay different, but the text is neither shuffled nor stored.
    """
    def digest(*columns) -> F.Column:
        return F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in columns])

    none, places = F.lit(None).cast("string"), ["PL_CITY", "PL_STATE", "PL_ZIP"]
    quarterly = digest("LGLNM", "TRDNM", F.concat_ws(", ", "PL_ADD1", "PL_ADD2"), *places)
    yearly = digest("lglname", "trdname", "pl_add1", "pl_city", "pl_state", "pl_zip")
    return (
        quarters.withColumns({"LGLNM": quarterly} | dict.fromkeys(["TRDNM", "PL_ADD1", "PL_ADD2", *places], none)),
        legacy.withColumns({"lglname": yearly, "pl_add1": F.lit("")} | dict.fromkeys(["trdname", "pl_city", "pl_state", "pl_zip"], none)),
    )


def industry_editions(tree: DataFrame) -> list[int]:
    """Edition years of the industry tree (a handful of values; collected once)."""
    return sorted(r[0] for r in tree.select("naics_year").distinct().collect())


def attach_industry_hierarchy(
    listing: DataFrame, tree: DataFrame, editions: Iterable[int], code_col: str = "naics6_code"
) -> DataFrame:
    """Add the edition of each row's year and every ancestor code; unmatched codes drop.

    The tree is a fixed-size dimension (codes x editions), so the join is a
    broadcast hash join; the big side is never shuffled for it.
    """
    dim = tree.select(F.col("naics_year"), F.col("naics6_code").alias(code_col), *ANCESTOR_COLUMNS)
    return listing.withColumn("naics_year", edition_for_year("year", editions)).join(
        dim, ["naics_year", code_col], "inner"
    )


ESTABLISHMENT_YEAR_COLUMNS = [
    "year", "seasid", "naics6_code", "own_code", "county_fips", "lglname", "trdname", "pl_add", "pl_city",
    "pl_state", "pl_zip", "avg_emp_annual", "tot_wages_annual", "tax_wages_annual", "naics_year",
    "naics5_code", "naics4_code", "naics3_code", "sector_code", "supersector_code",
]


def establishment_years(quarters: DataFrame, legacy: DataFrame, tree: DataFrame, editions: Iterable[int]) -> DataFrame:
    """Classified annual establishment listing: current quarterly versions annualized,
    stacked on the legacy annual file, with each code's industry ancestors."""
    quarterly = annualize_quarters(current_quarter_versions(quarters, columns=ANNUAL_INPUT_COLUMNS))
    stacked = stack_establishment_eras(quarterly, legacy_establishment_years(legacy), copartition=True)
    return attach_industry_hierarchy(stacked, tree, editions).select(*ESTABLISHMENT_YEAR_COLUMNS)


def _cell_aggregates(emp: str, wages: str, largest: str | None = None, firms: str | None = None) -> list[F.Column]:
    """Sum of employment, sum of wages, largest establishment, establishment count.

    With ``largest``/``firms`` given the inputs are already cells and are re-aggregated.
    """
    return [
        F.sum(emp).alias("employment"),
        F.sum(wages).alias("wages"),
        F.max(largest or emp).alias("largest_firm"),
        (F.sum(firms) if firms else F.count(F.lit(1))).alias("total_firms"),
    ]


def ownership_cells(listing: DataFrame) -> DataFrame:
    """Cells by (year, lvl, county, ownership, ancestor code) over industry levels 1-6.

    Each establishment year counts once per level.  The expansion happens
    map-side and is immediately combined by the partial aggregate, so only
    one row per cell and task crosses the shuffle.
    """
    levels = F.array(*[F.struct(F.lit(lvl).alias("lvl"), F.col(c).alias("code")) for lvl, c in LEVEL_COLUMNS])
    expanded = listing.select(
        "year", "county_fips", "own_code", "avg_emp_annual", "tot_wages_annual", F.explode(levels).alias("_l")
    ).select("year", "_l.lvl", "county_fips", "own_code", F.col("_l.code").alias("naics"),
             "avg_emp_annual", "tot_wages_annual")
    return expanded.where(F.col("naics").isNotNull()).groupBy("year", "lvl", "county_fips", "own_code", "naics").agg(
        *_cell_aggregates("avg_emp_annual", "tot_wages_annual")
    )


CELL_COLUMNS = ["year", "lvl", "county_fips", "naics", "employment", "wages", "largest_firm", "total_firms"]


def private_cells(own_cells: DataFrame) -> DataFrame:
    """Private ownership cells under their industry codes."""
    return own_cells.where(F.col("own_code") == PRIVATE).select(*CELL_COLUMNS)


def government_cells(own_cells: DataFrame) -> DataFrame:
    """Government ownerships under synthetic codes ('1001' at level 1, then '0d', '0dd', ...),
    merging cells of different ownerships that share a code."""
    gov = own_cells.where(~F.col("own_code").isin(PRIVATE, TOTAL_OWNERSHIP))
    return (
        gov.withColumn("naics", government_code("own_code", "lvl"))
        .groupBy("year", "lvl", "county_fips", "naics")
        .agg(*_cell_aggregates("employment", "wages", "largest_firm", "total_firms"))
        .select(*CELL_COLUMNS)
    )


def total_cells(own_cells: DataFrame) -> DataFrame:
    """All-industry total: the level-1 cells of every ownership, as level 0, code '10'."""
    return (
        own_cells.where(F.col("lvl") == 1)
        .groupBy("year", "county_fips")
        .agg(*_cell_aggregates("employment", "wages", "largest_firm", "total_firms"))
        .select("year", F.lit(0).alias("lvl"), "county_fips", F.lit(ALL_INDUSTRIES).alias("naics"),
                "employment", "wages", "largest_firm", "total_firms")
    )


def county_cells(own_cells: DataFrame) -> DataFrame:
    """Private, government and total cells by county.  The three sets have disjoint codes."""
    return private_cells(own_cells).unionByName(government_cells(own_cells)).unionByName(total_cells(own_cells))


def area_rollup(
    cells: DataFrame,
    membership: DataFrame,
    skip_county: str = "900",
    skip_year: int = 2006,
) -> DataFrame:
    """Add county cells into every area of each county; counts rounded half to even.

    Membership is a fixed-size bridge (counties x area types) and is
    broadcast.  The statewide pseudo county is left out in ``skip_year``
    only, where its records duplicate county records.
    """
    kept = cells.where(~((F.col("county_fips") == skip_county) & (F.col("year") == skip_year)))
    joined = kept.join(membership.select("county_fips", "area_type", "area_id"), "county_fips", "inner")
    return joined.groupBy("year", "lvl", "area_type", "area_id", "naics").agg(
        half_even_count(F.sum("employment")).alias("employment"),
        F.sum("wages").alias("wages"),
        half_even_count(F.max("largest_firm")).alias("largest_firm"),
        F.sum("total_firms").alias("total_firms"),
    )


def private_sector_cells(quarters: DataFrame, tree: DataFrame, membership: DataFrame, editions: Iterable[int]) -> DataFrame:
    """Private payroll jobs and wages by area and sector from the quarterly records alone.

    Every landed row counts (repeats and corrections included).  Rows are
    summed to establishment years, classified to their sector, and added
    into every area of their county.
    """
    rows = quarters.where(usable_quarter() & usable_county() & (F.col("OWN_CODE") == PRIVATE))
    est = rows.groupBy(
        F.col("YEAR").alias("year"),
        establishment_id("UI_ACCT_NUM", "RUN").alias("seasid"),
        F.col("naics").alias("naics6_code"),
        F.col("CNTY").alias("county_fips"),
    ).agg(
        F.sum(monthly_jobs_share("M1EMP", "M2EMP", "M3EMP")).alias("jobs"),
        F.sum("TOTAL_WAGES").alias("wages"),
    )
    sectors = tree.select("naics_year", "naics6_code", F.col("sector_code").alias("naics"))
    classified = est.withColumn("naics_year", edition_for_year("year", editions)).join(
        sectors, ["naics_year", "naics6_code"], "inner"
    )
    in_areas = classified.join(membership.select("county_fips", "area_type", "area_id"), "county_fips")
    return in_areas.groupBy("year", "area_type", "area_id", "naics").agg(
        half_even_count(F.sum("jobs")).alias("employment"),
        F.sum("wages").alias("wages"),
        half_even_count(F.max("jobs")).alias("largest_firm"),
        F.count(F.lit(1)).alias("total_firms"),
    )


def level_totals(area_cells: DataFrame) -> DataFrame:
    """Reconciliation report: cell totals by year, industry level and area type."""
    return area_cells.groupBy("year", "lvl", "area_type").agg(
        F.sum("employment").alias("employment"),
        F.sum("wages").alias("wages"),
        F.max("largest_firm").alias("largest_firm"),
        F.sum("total_firms").alias("total_firms"),
    )


# Named columns kept from the state's payroll extract, followed by the Estab..Timeperiod range.
EXTRACT_COLUMNS = ["county_fips", "Areaname", "Periodyear", "Ownership", "OwnershipDesc", "Code", "Title", "Avgemp"]


def annual_extract(extract: DataFrame, first: str = "Estab", last: str = "Timeperiod", annual_period: str = "00") -> DataFrame:
    """Annual rows of the state's payroll extract with the county taken from the area code.

    Keeps ``Period == '00'``, derives ``county_fips`` as the last three
    characters of ``Area`` and keeps the named columns plus every column from
    ``first`` to ``last`` in file order (only the schema is inspected).
    """
    cols = extract.columns
    span = cols[cols.index(first): cols.index(last) + 1]
    annual = extract.where(F.col("Period") == annual_period).withColumn("county_fips", F.substring(F.col("Area"), -3, 3))
    return annual.select(*EXTRACT_COLUMNS, *[c for c in span if c not in EXTRACT_COLUMNS])
