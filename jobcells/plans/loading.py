"""Named loading jobs: landed files into typed tables, keyed merges and versioned releases.

Each job takes the folder of landed tables and an optional target folder;
without one it loads into a fresh folder under the session's checkpoint
directory, so every call starts from an empty target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.plans.run import EstimatesRun
from jobcells.session import new_work_dir
from jobcells.sources import ingest
from jobcells.sources.keyed import KeyedTable
from jobcells.sources.releases import ReleaseStore
from jobcells.sources.tables import ESTABLISHMENT_QUARTERS, Landed, table_path

RELEASE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("area_id", T.StringType()),
        T.StructField("ind_code", T.StringType()),
        T.StructField("jobs", T.DoubleType()),
    ]
)


def ingest_establishment_quarters(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Landed quarterly records loaded into a typed table partitioned by YEAR (files loaded once)."""
    target = target or new_work_dir(spark, "quarters_table")
    return ingest.ingest_establishment_quarters(spark, table_path(tables_dir, "establishment_quarters"), target)


def ingest_legacy_establishments(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The legacy annual establishment file loaded into a typed table partitioned by year."""
    target = target or new_work_dir(spark, "legacy_table")
    return ingest.ingest_legacy_establishments(spark, table_path(tables_dir, "legacy_establishments"), target)


def ingest_farm_census(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Landed farm census extracts loaded into one flat typed table partitioned by YEAR."""
    target = target or new_work_dir(spark, "farm_census_table")
    return ingest.ingest_farm_census(spark, table_path(tables_dir, "farm_census"), target, fmt="parquet")


def ingest_nonemployer_vintages(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Nonemployer releases harmonized into one table, adding only vintages not yet held."""
    target = target or new_work_dir(spark, "nonemployer_table")
    return ingest.ingest_nonemployer_vintages(spark, Landed(spark, tables_dir).nonemployer_counts, target)


def ingest_indicator_releases(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Macro, county labour and vendor releases stacked into one long table partitioned by source."""
    target = target or new_work_dir(spark, "indicator_table")
    obs = Landed(spark, tables_dir).indicator_observations
    sources = {s: obs.where(F.col("source") == s) for s in ("macro", "laus", "vendor")}
    other = obs.where(~F.col("source").isin(*sources.keys()) | F.col("source").isNull())
    return ingest.ingest_indicator_releases(spark, {**sources, "other": other}, target)


QUARTER_KEY = ["UI_ACCT_NUM", "RUN", "YEAR", "Quarter"]


def quarter_table(spark: SparkSession, root: str) -> KeyedTable:
    """The keyed table of current establishment-quarter versions, partitioned by YEAR."""
    return KeyedTable(spark, root, ESTABLISHMENT_QUARTERS, QUARTER_KEY, "received_at", "YEAR")


def upsert_quarter_corrections(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Landed records merged into the keyed table of current quarter versions."""
    table = quarter_table(spark, target or new_work_dir(spark, "current_quarters"))
    table.merge(Landed(spark, tables_dir).establishment_quarters)
    return table.read()


def publish_release_vintage(
    spark: SparkSession,
    tables_dir: str,
    vintage: int = 2024,
    version: str = "v1",
    root: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Publish the public jobs table as (vintage, version), mark it latest, and read the latest back."""
    store = ReleaseStore(spark, root or new_work_dir(spark, "releases"), RELEASE_SCHEMA)
    store.publish(EstimatesRun(spark, tables_dir).release(), vintage, version, overwrite=overwrite, latest=True)
    return store.read_latest()
