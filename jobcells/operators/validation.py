"""Record validation: why a landed quarter cannot enter the estimates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobcells.functions.columns import edition_for_year

# Reasons, in the order they are tested; a row gets the first that applies.
REASONS = ["bad_quarter", "no_county", "statewide", "unknown_industry"]

QUARANTINE_COLUMNS = ["UI_ACCT_NUM", "RUN", "YEAR", "Quarter", "received_at", "reason"]


def with_reason(quarters: DataFrame, tree: DataFrame, editions: Iterable[int]) -> DataFrame:
    """Adds ``reason``: the first failed check, or null for a usable row.

    The industry check looks the code up in the tree edition of the row's
    year (a broadcast of the fixed-size tree); codes compare exactly.
    """
    known = tree.select("naics_year", F.col("naics6_code").alias("_code"), F.lit(True).alias("_known")).distinct()
    df = quarters.withColumn("_ed", edition_for_year("YEAR", editions))
    joined = df.join(
        known, (df["_ed"] == known["naics_year"]) & (df["naics"] == known["_code"]), "left"
    )
    reason = (
        F.when(~F.col("Quarter").isin(1, 2, 3, 4) | F.col("Quarter").isNull(), F.lit("bad_quarter"))
        .when(F.col("CNTY").isNull(), F.lit("no_county"))
        .when(F.col("CNTY") == "900", F.lit("statewide"))
        .when(F.col("_known").isNull(), F.lit("unknown_industry"))
    )
    return joined.withColumn("reason", reason).drop("_ed", "naics_year", "_code", "_known")


def quarantined(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def usable(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("reason").isNull()).drop("reason")


def reason_counts(flagged: DataFrame) -> DataFrame:
    """Rows per reason (null reason = usable)."""
    return flagged.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def doubtful_counts(quarters: DataFrame, year_col: str = "YEAR") -> DataFrame:
    """Per year: rows with a quarter outside 1-4, with a null month, and in the statewide county '900'."""
    return quarters.groupBy(year_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((~F.col("Quarter").isin(1, 2, 3, 4)).cast("int")).alias("bad_quarter"),
        F.sum((F.col("M1EMP").isNull() | F.col("M2EMP").isNull() | F.col("M3EMP").isNull()).cast("int")).alias("null_month"),
        F.sum((F.col("CNTY") == "900").cast("int")).alias("statewide"),
    )
