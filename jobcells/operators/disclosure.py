"""Disclosure control: the "80/3" rule, complementary suppression and the public jobs table.

A cell is sensitive when its largest establishment holds at least 80% of
its jobs or it has at most 3 firms.  A sensitive cell is masked (primary
suppression) unless its value is already public (within 1 job of the
published figure).  In a group with exactly one masked cell that cell could
be recovered from the group total, so the smallest other cell is masked too
(complementary suppression).  Groups are small (one area, level and year),
so every rule is a window over one hash partitioning, never a self join.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcells.functions.columns import monthly_jobs_share

SHARE = 0.8
MIN_FIRMS = 3
TOLERANCE = 1.0

GROUP = ["area_id", "ind_lvl", "year"]


def disclosure_scope(combined: DataFrame) -> DataFrame:
    """Cells in disclosure scope, labelled by ownership.

    The all-industry total (level 0, '10') is ownership '0'; the level-2
    government cells '01', '02', '03' are ownerships '1', '2', '3' under
    industry codes '1', '2', '3'; other level-2 cells are private sectors.
    Other levels drop.
    """
    lvl, naics = F.col("lvl"), F.col("naics")
    gov = (lvl == 2) & naics.isin("01", "02", "03")
    total = (lvl == 0) & (naics == "10")
    scoped = combined.where(total | (lvl == 2))
    own = F.when(total, F.lit("0")).when(gov, F.substring(naics, 2, 1)).otherwise(F.lit("5"))
    ind = F.when(gov, F.substring(naics, 2, 1)).otherwise(naics)
    return scoped.select(
        "year", "area_type", "area_id",
        F.when(total, F.lit(0)).otherwise(F.lit(2)).alias("ind_lvl"),
        ind.alias("ind_code"),
        own.alias("own_code"),
        "jobs", "firms", "largest_firm",
    )


def attach_published(cells: DataFrame, published: DataFrame) -> DataFrame:
    """Add the already public annual average on (year, area, ownership, industry); null if none.

    The public table keeps the total and the governments under industry '10'.
    """
    pub = published.select(
        "year",
        F.col("area_fips").alias("area_id"),
        "own_code",
        F.col("industry_code").alias("_public_code"),
        F.col("annual_avg_emplvl").alias("published"),
    )
    code = F.when(F.col("own_code").isin("0", "1", "2", "3"), F.lit("10")).otherwise(F.col("ind_code"))
    cells = cells.withColumn("_public_code", code)
    return cells.join(pub, ["year", "area_id", "own_code", "_public_code"], "left").drop("_public_code")


def sensitive(jobs: F.Column, largest: F.Column, firms: F.Column, share: float = SHARE, min_firms: int = MIN_FIRMS) -> F.Column:
    """(largest / jobs >= share) or (firms <= min_firms), in three-valued logic.

    ``x / 0`` is +infinity for x > 0 (dominant), -infinity for x < 0 and
    unknown for 0 / 0; a null operand is unknown.
    """
    largest = largest.cast("double")
    ratio_test = (
        F.when(jobs.isNull() | largest.isNull(), F.lit(None).cast("boolean"))
        .when(jobs != 0, (largest / jobs) >= F.lit(share))
        .when(largest > 0, F.lit(True))
        .when(largest < 0, F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
    return ratio_test | (firms <= F.lit(min_firms))


def primary_flag(
    cells: DataFrame,
    share: float = SHARE,
    min_firms: int = MIN_FIRMS,
    tolerance: float = TOLERANCE,
    on_unknown: str = "suppress",
) -> DataFrame:
    """Primary suppression: sensitive and not within ``tolerance`` of the public figure.

    ``on_unknown='suppress'`` masks a cell whose test is unknown (for example
    a sensitive cell with no public figure); ``'propagate'`` keeps the null.
    """
    test = sensitive(F.col("jobs"), F.col("largest_firm"), F.col("firms"), share, min_firms) & (
        F.abs(F.col("jobs") - F.col("published")) > F.lit(tolerance)
    )
    if on_unknown == "suppress":
        test = F.coalesce(test, F.lit(True))
    elif on_unknown != "propagate":
        raise ValueError("on_unknown must be 'suppress' or 'propagate'")
    return cells.withColumn("primary_flag", test)


def smallest_first(*tiebreak: str) -> list[F.Column]:
    """Order for choosing a complementary cell: fewest jobs, null jobs last, then the tie-breakers."""
    return [F.col("jobs").asc_nulls_last(), *[F.col(c).asc() for c in tiebreak]]


def complementary_flag(flagged: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """In a group with exactly one primary cell, also mask its smallest unflagged cell.

    Ties go to the smaller ``ind_code``.  A group with no primary, or two or
    more, gets nothing more.
    """
    w_all = Window.partitionBy(*group)
    w_rank = Window.partitionBy(*group).orderBy(F.col("primary_flag").asc_nulls_last(), *smallest_first("ind_code"))
    n_primary = F.sum(F.when(F.col("primary_flag"), 1).otherwise(0)).over(w_all)
    first_unflagged = (F.row_number().over(w_rank) == 1) & ~F.coalesce(F.col("primary_flag"), F.lit(True))
    return flagged.withColumn("complementary_flag", (n_primary == 1) & first_unflagged)


FLAG_COLUMNS = [
    "year", "area_type", "area_id", "ind_lvl", "ind_code", "own_code", "jobs", "firms", "largest_firm",
    "published", "primary_flag", "complementary_flag", "final_flag", "final_jobs",
]


def apply_suppression(flagged: DataFrame) -> DataFrame:
    """final = primary or complementary; masked cells lose jobs and largest firm."""
    final = F.col("primary_flag") | F.col("complementary_flag")
    out = flagged.withColumn("final_flag", final)
    masked = F.coalesce(F.col("final_flag"), F.lit(True))
    return out.select(
        "year", "area_type", "area_id", "ind_lvl", "ind_code", "own_code", "jobs",
        F.col("firms").cast("double").alias("firms"),
        F.when(masked, F.lit(None).cast("long")).otherwise(F.col("largest_firm")).alias("largest_firm"),
        "published", "primary_flag", "complementary_flag", "final_flag",
        F.when(masked, F.lit(None).cast("double")).otherwise(F.col("jobs")).alias("final_jobs"),
    )


def suppression_flags(
    combined: DataFrame,
    published: DataFrame,
    share: float = SHARE,
    min_firms: int = MIN_FIRMS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Every scoped cell with its public figure, primary, complementary and final flags."""
    cells = attach_published(disclosure_scope(combined), published)
    flagged = primary_flag(cells, share, min_firms, tolerance)
    return apply_suppression(complementary_flag(flagged)).select(*FLAG_COLUMNS)


def publishable_jobs(flags: DataFrame, since: int = 2001) -> DataFrame:
    """The public jobs table: levels 0 and 2 from ``since``; area as its last three characters."""
    return flags.where((F.col("ind_lvl").isin(0, 2)) & (F.col("year") >= since)).select(
        "year",
        F.substring(F.col("area_id"), -3, 3).alias("area_id"),
        "ind_code",
        F.col("final_jobs").alias("jobs"),
    )


def suppressed_totals(flags: DataFrame) -> DataFrame:
    """Jobs hidden by suppression per (year, area, industry level), and per (year, area level, industry level).

    One pass with grouping sets; the overall rows carry a null area_id.
    Groups without a masked cell give no row.
    """
    masked = flags.where(F.col("final_flag"))
    agg = masked.groupingSets(
        [["year", "area_type", "area_id", "ind_lvl"], ["year", "area_type", "ind_lvl"]],
        "year", "area_type", "area_id", "ind_lvl",
    ).agg(F.coalesce(F.sum("jobs"), F.lit(0.0)).alias("total_jobs"))
    return agg.select("year", "area_type", "area_id", "ind_lvl", "total_jobs")


def county_parents(membership: DataFrame, parent_types: tuple[str, ...] = ("region", "state")) -> DataFrame:
    """Bridge from a county's own area id to each region or state area containing it.

    Fixed size: counties x parent types.
    """
    own = membership.where(F.col("area_type") == "county").select("county_fips", F.col("area_id").alias("county_area_id"))
    parents = membership.where(F.col("area_type").isin(*parent_types)).select(
        "county_fips", F.col("area_id").alias("parent_id")
    )
    return own.join(parents, "county_fips").select("county_area_id", "parent_id").distinct()


def margin_disclosure_check(flags: DataFrame, membership: DataFrame) -> DataFrame:
    """Masked county cells recoverable from an unmasked region or state total.

    For each parent area with its own cell unmasked, count the member county
    cells of the same year and industry; report when exactly one is masked.
    """
    bridge = county_parents(membership)
    members = flags.join(bridge, flags["area_id"] == bridge["county_area_id"]).select(
        "year", "ind_code", "parent_id", "county_area_id", "final_flag"
    )
    per_parent = members.groupBy("year", "ind_code", "parent_id").agg(
        F.count(F.lit(1)).alias("member_cells"),
        F.sum(F.when(F.col("final_flag"), 1).otherwise(0)).alias("_masked"),
        F.max_by("county_area_id", F.when(F.col("final_flag"), 1).otherwise(0)).alias("county_area_id"),
    )
    open_parents = flags.where(~F.col("final_flag")).select(
        "year", "ind_code", F.col("area_id").alias("parent_id")
    )
    return (
        per_parent.where(F.col("_masked") == 1)
        .join(open_parents, ["year", "ind_code", "parent_id"], "left_semi")
        .select("year", "ind_code", F.col("parent_id").alias("area_id"), "county_area_id", "member_cells")
    )


def iterative_suppression(
    flags: DataFrame,
    membership: DataFrame,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repeat complementary suppression until no group or county-to-area margin is left with one masked cell.

    Round 0 masks the primary cells.  Each round masks, all at once, (a) the
    smallest unmasked cell of every (year, area, level) group with exactly
    one masked cell and (b) the smallest unmasked member county of every
    region or state cell that is unmasked while exactly one of its member
    counties is masked.  Fewest jobs first, null jobs last, then smaller
    ind_code, then smaller area_id.  ``keep`` materializes each round so the
    plan stays flat; the loop ends when a round masks nothing.
    """
    cells = keep(
        flags.select(
            "year", "area_type", "area_id", "ind_lvl", "ind_code", "jobs",
            F.col("primary_flag").alias("masked"),
            F.when(F.col("primary_flag"), F.lit(0)).cast("int").alias("mask_round"),
        )
    )
    bridge = county_parents(membership)
    order = smallest_first("ind_code", "area_id")
    for rnd in itertools.count(1):
        # (a) groups of one area, level and year
        w_all = Window.partitionBy(*GROUP)
        w_rank = Window.partitionBy(*GROUP).orderBy(F.col("masked").asc(), *order)
        picks_a = (
            cells.withColumn("_n", F.sum(F.col("masked").cast("int")).over(w_all))
            .withColumn("_rn", F.row_number().over(w_rank))
            .where((F.col("_n") == 1) & ~F.col("masked") & (F.col("_rn") == 1))
            .select("year", "area_id", "ind_code")
        )
        # (b) county-to-parent margins
        members = cells.join(bridge, cells["area_id"] == bridge["county_area_id"]).select(
            "year", "ind_code", "parent_id", "area_id", "jobs", "masked"
        )
        open_parents = cells.where(~F.col("masked")).select("year", "ind_code", F.col("area_id").alias("parent_id"))
        wb_all = Window.partitionBy("year", "ind_code", "parent_id")
        wb_rank = Window.partitionBy("year", "ind_code", "parent_id").orderBy(F.col("masked").asc(), *order)
        picks_b = (
            members.join(open_parents, ["year", "ind_code", "parent_id"], "left_semi")
            .withColumn("_n", F.sum(F.col("masked").cast("int")).over(wb_all))
            .withColumn("_rn", F.row_number().over(wb_rank))
            .where((F.col("_n") == 1) & ~F.col("masked") & (F.col("_rn") == 1))
            .select("year", "area_id", "ind_code")
        )
        picks = picks_a.unionByName(picks_b).distinct().withColumn("_new", F.lit(True))
        updated = keep(
            cells.join(picks, ["year", "area_id", "ind_code"], "left").select(
                "year", "area_type", "area_id", "ind_lvl", "ind_code", "jobs",
                (F.col("masked") | F.coalesce(F.col("_new"), F.lit(False))).alias("masked"),
                F.when(F.col("_new") & ~F.col("masked"), F.lit(rnd)).otherwise(F.col("mask_round")).alias("mask_round"),
            )
        )
        changed = updated.where(F.col("mask_round") == rnd).limit(1).count()
        cells = updated
        if changed == 0:
            break
    return cells.select(
        "year", "area_type", "area_id", "ind_lvl", "ind_code",
        F.when(F.col("masked"), F.lit(None).cast("double")).otherwise(F.col("jobs")).alias("jobs"),
        "masked", "mask_round",
    )


def hidden_by_employer(current: DataFrame, areas: DataFrame, share: float = SHARE, min_members: int = MIN_FIRMS) -> DataFrame:
    """Private cells that are sensitive when employers are the members, but not when establishments are.

    ``current`` holds classified private quarters in their current version.  An
    employer is everything under one ``EIN``, or one account where that is null.
    Quarters are summed by establishment and employer first; then each such row
    counts once as either kind of member, and one pass judges both.
    """
    share_of_year = monthly_jobs_share("M1EMP", "M2EMP", "M3EMP")
    keys = [F.col("YEAR").alias("year"), F.col("CNTY").alias("county_fips"), "sector_code", "UI_ACCT_NUM", "RUN", "EIN"]
    rows = current.groupBy(*keys).agg(F.coalesce(F.sum(share_of_year), F.lit(0.0)).alias("jobs"))
    establishment = F.struct(F.lit("establishment").alias("kind"), F.col("UI_ACCT_NUM").alias("one"), F.col("RUN").alias("two"))
    by_account = F.when(F.col("EIN").isNull(), "account").otherwise("ein")
    employer = F.struct(F.lit("employer").alias("kind"), F.coalesce("EIN", "UI_ACCT_NUM").alias("one"), by_account.alias("two"))
    cell = ["year", "area_type", "area_id", "sector_code"]
    members = rows.join(areas, "county_fips").select(*cell, "jobs", F.inline(F.array(establishment, employer)))
    members = members.groupBy(*cell, "kind", "one", "two").agg(F.sum("jobs").alias("jobs"))

    def of(kind: str, value: F.Column) -> F.Column:
        return F.when(F.col("kind") == kind, value)

    columns = []
    for kind in ("establishment", "employer"):
        columns += [F.count(of(kind, F.lit(1))).alias(f"{kind}s"), F.max(of(kind, F.col("jobs"))).alias(f"largest_{kind}")]
    cells = members.groupBy(*cell).agg(F.sum(of("establishment", F.col("jobs"))).alias("jobs"), *columns)

    def exposed(kind: str) -> F.Column:
        dominant = (F.col("jobs") != 0) & (F.col(f"largest_{kind}") >= (share - 1e-9) * F.col("jobs"))
        return dominant | (F.col(f"{kind}s") <= min_members)

    return cells.where(exposed("employer") & ~exposed("establishment"))
