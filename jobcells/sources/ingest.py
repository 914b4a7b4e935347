"""Incremental loaders for landed files and releases.

Each loader reads only what is not yet held (landed files not yet loaded,
vintages not yet present, releases not yet stored), types it with an
explicit schema, and appends it to a ``BatchTable``, which makes a stopped
load safe to rerun.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.operators import validation
from jobcells.operators.frames import stack
from jobcells.sources.batches import BatchTable, list_files
from jobcells.sources.files import scan_csv_with_layout
from jobcells.sources.stages import write_table
from jobcells.sources.tables import (
    ESTABLISHMENT_QUARTERS,
    FARM_CENSUS,
    INDICATOR_OBSERVATIONS,
    LEGACY_ESTABLISHMENTS,
    NONEMPLOYER_COUNTS,
)


def read_landed(
    spark: SparkSession, files: Sequence[dict], schema: T.StructType, fmt: str = "parquet", null_value: str = "NA"
) -> DataFrame:
    """Read the listed files with an explicit schema (no inference), columns in folder names included."""
    out = None
    for root in sorted({f["root"] for f in files}):
        reader = spark.read.schema(schema).option("basePath", root)
        if fmt == "csv":
            reader = reader.options(header=True, nullValue=null_value, escape='"')
        part = reader.format(fmt).load([f["path"] for f in files if f["root"] == root])
        out = part if out is None else out.unionByName(part)
    return out


def load_new_files(
    spark: SparkSession,
    pattern: str,
    target: str,
    schema: T.StructType,
    partition_by: Sequence[str],
    fmt: str = "parquet",
    report=None,
) -> BatchTable:
    """Append every landed file matching ``pattern`` that no committed batch holds yet.

    A file is identified by its path, size and modification time.  ``report``
    (rows -> DataFrame) is written next to the batch as its validation report.
    """
    table = BatchTable(spark, target, schema, partition_by)
    held = {(f["path"], f["size"], f["mtime"]) for m in table.markers() for f in m.get("files", [])}
    landed = [f for f in list_files(spark, pattern) if (f["path"], f["size"], f["mtime"]) not in held]
    if landed:
        rows = read_landed(spark, landed, schema, fmt)
        batch = table.append(rows, {"files": landed})
        if report is not None:
            write_table(report(rows), f"{target}/_reports/{batch}")
    return table


def ingest_establishment_quarters(spark: SparkSession, pattern: str, target: str) -> DataFrame:
    """Load landed quarterly records into a table partitioned by YEAR, every row kept.

    Doubtful rows (quarter outside 1-4, a null month, county '900') are kept
    and only counted per YEAR in the batch's validation report.
    """
    table = load_new_files(
        spark, pattern, target, ESTABLISHMENT_QUARTERS, ["YEAR"], report=validation.doubtful_counts
    )
    return table.read().select(*ESTABLISHMENT_QUARTERS.fieldNames())


def ingest_legacy_establishments(spark: SparkSession, pattern: str, target: str) -> DataFrame:
    """Load the legacy annual establishment file into a table partitioned by year, every row kept."""
    table = load_new_files(spark, pattern, target, LEGACY_ESTABLISHMENTS, ["year"])
    return table.read().select(*LEGACY_ESTABLISHMENTS.fieldNames())


FARM_RECORD_FIELDS = FARM_CENSUS.fieldNames()


def flatten_census_records(df: DataFrame, array_field: str = "data") -> DataFrame:
    """Nested census responses ({"data": [record, ...]}) to one row per record."""
    return df.select(F.explode(F.col(array_field)).alias("_r")).select("_r.*")


def read_farm_census(spark: SparkSession, files: Sequence[dict], fmt: str) -> DataFrame:
    """Farm census extracts as flat typed rows; every code and VALUE stays text exactly as landed."""
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in FARM_RECORD_FIELDS])
    if fmt == "json":
        nested = T.StructType([T.StructField("data", T.ArrayType(text_schema))])
        rows = flatten_census_records(read_landed(spark, files, nested, fmt))
    elif fmt == "csv":
        rows = read_landed(spark, files, text_schema, fmt, null_value="")
    else:
        rows = read_landed(spark, files, FARM_CENSUS, fmt)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FARM_CENSUS.fields])


def ingest_farm_census(spark: SparkSession, pattern: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Load landed farm census extracts (Parquet, CSV or nested JSON) into a table partitioned by YEAR."""
    table = BatchTable(spark, target, FARM_CENSUS, ["YEAR"])
    held = {(f["path"], f["size"], f["mtime"]) for m in table.markers() for f in m.get("files", [])}
    landed = [f for f in list_files(spark, pattern) if (f["path"], f["size"], f["mtime"]) not in held]
    if landed:
        table.append(read_farm_census(spark, landed, fmt), {"files": landed})
    return table.read()


NAICS_COLUMN = re.compile(r"^naics\d{2,4}_")


def harmonize_vintage(release: DataFrame, vintage: int, code_column: str = "naics") -> DataFrame:
    """One release in the common layout: vintage first, lower-case names, one name for the industry code.

    The code's own name changes with the classification edition
    (``NAICS2017_CODE``); a release without exactly one such column is refused.
    """
    codes = [c for c in release.columns if NAICS_COLUMN.match(c.lower())]
    if len(codes) != 1:
        raise ValueError(f"the release of {vintage} has {len(codes)} industry code columns, not one: {codes}")
    names = {c: code_column if c == codes[0] else c.lower() for c in release.columns}
    kept = [F.col(f"`{c}`").alias(name) for c, name in names.items() if name != "vintage"]
    return release.select(F.lit(int(vintage)).cast("int").alias("vintage"), *kept)


def stack_vintages(releases: Mapping[int, DataFrame]) -> DataFrame:
    """Harmonized releases, every row kept, matched by column name; a column that a release lacks is null for it."""
    return stack([harmonize_vintage(release, vintage) for vintage, release in sorted(releases.items())])


def load_public_payroll_files(spark: SparkSession, paths: str | Sequence[str], layout: DataFrame, target: str) -> DataFrame:
    """Write landed public payroll files as one table at ``target`` and return it.

    Column names and types come from the ``layout`` table by position.
    """
    rows = scan_csv_with_layout(spark, paths, layout)
    write_table(rows, target)
    return spark.read.schema(rows.schema).parquet(target)


def missing_vintages(available: DataFrame, held: DataFrame, since: int = 2000) -> DataFrame:
    """Distinct available vintages from ``since`` on that are not held (an anti join)."""
    return (
        available.select("vintage").where(F.col("vintage") >= since).distinct()
        .join(held.select("vintage").distinct(), "vintage", "left_anti")
    )


def ingest_nonemployer_vintages(spark: SparkSession, source: DataFrame, target: str, since: int = 2000) -> DataFrame:
    """Add the vintages from ``since`` on that the target does not hold; each distinct row once.

    Only the missing vintages are read (a semi join pushes the choice down
    before the distinct).  Vintages are committed together as one batch.
    """
    table = BatchTable(spark, target, NONEMPLOYER_COUNTS, ["vintage"])
    held_list = sorted({v for m in table.markers() for v in m.get("vintages", [])})
    held = spark.createDataFrame([(v,) for v in held_list], "vintage int")
    todo = missing_vintages(source, held, since)
    todo_list = sorted(r[0] for r in todo.collect())
    if todo_list:
        rows = source.where(F.col("vintage").isin(*todo_list))
        lowered = rows.select(*[F.col(c).alias(c.lower()) for c in rows.columns])
        table.append(lowered.distinct(), {"vintages": todo_list})
    return table.read().select(*NONEMPLOYER_COUNTS.fieldNames())


RELEASE_KEY = ["series_id", "realtime_start"]


def ingest_indicator_releases(spark: SparkSession, sources: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Stack landed series releases into one long table partitioned by source.

    Frames are matched by column name (absent columns null); a release
    (series_id, realtime_start) already held is not loaded again.
    """
    table = BatchTable(spark, target, INDICATOR_OBSERVATIONS, ["source"])
    stacked = None
    for name, frame in sources.items():
        f = frame if "source" in frame.columns else frame.withColumn("source", F.lit(name))
        stacked = f if stacked is None else stacked.unionByName(f, allowMissingColumns=True)
    if stacked is None:
        return table.read()
    held = table.read().select(*RELEASE_KEY).distinct()
    new_rows = stacked.join(held, RELEASE_KEY, "left_anti")
    if new_rows.limit(1).count() > 0:
        table.append(new_rows)
    return table.read()
