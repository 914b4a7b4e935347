"""Delimited-file sources and sinks: typed CSV reads, layout-driven schemas, CSV exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "NA"

# Layout type names and the Spark type each becomes; anything else is read as text.
LAYOUT_TYPES = {"Text": T.StringType(), "Date": T.DateType(), "Numeric": T.DoubleType()}


def scan_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, null_value: str = NULL_TEXT, multi_line: bool = False
) -> DataFrame:
    """Header CSV files (one path, a glob or a list) as one table with an explicit schema.

    Quotes inside quoted fields are doubled.  ``multi_line`` allows line breaks
    there too; each file is then read by one task.
    """
    reader = spark.read.schema(schema).options(header=True, nullValue=null_value, escape='"', multiLine=multi_line)
    return reader.csv(paths)


def schema_from_layout(layout: DataFrame, name_col: str = "field_name", type_col: str = "data_type") -> T.StructType:
    """A schema from a layout table (one row per column, in file order).

    The layout is a small metadata table, so it is collected; the data is not.
    """
    rows = layout.select(name_col, type_col).collect()
    return T.StructType([T.StructField(r[0], LAYOUT_TYPES.get(r[1], T.StringType()), True) for r in rows])


def scan_csv_with_layout(spark: SparkSession, paths: str | Sequence[str], layout: DataFrame) -> DataFrame:
    """Header CSV files named and typed by position from a layout table (Text, Date, Numeric; else text).

    Headers are skipped, whatever they say.  Text stays as it is, line breaks in
    quotes included; only a field without any text or quotes is null.  A row
    with more or fewer fields than the layout, or one that its type can't hold,
    ends the job in the task that reads it.
    """
    reader = spark.read.schema(schema_from_layout(layout)).options(
        header=True, escape='"', multiLine=True, nullValue="\0", mode="FAILFAST"  # no field is a lone zero character
    )
    return reader.csv(paths)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Header CSV with NA for null.  ``single_file`` writes one part file (for small exports)."""
    out = df.repartition(1) if single_file else df  # only the write itself is one task
    out.write.mode("overwrite").option("header", True).option("nullValue", NULL_TEXT).option(
        "emptyValue", ""
    ).options(escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return scan_csv(spark, path, schema)


def write_by_area_level(
    matrix: DataFrame,
    path: str,
    value_cols: Sequence[str],
    levels: Sequence[str] = ("county", "state", "region"),
    level_col: str = "area_type",
    id_col: str = "var",
) -> None:
    """One header CSV per area level holding ``id_col`` and the value columns, NA for null.

    Each level is written to ``<path>/<level_col>=<level>/`` as a single part
    file; a level without rows still gets a header-only file.  Exports are
    small (series x areas), so one task per level is enough.
    """
    for level in levels:
        part = matrix.where(F.col(level_col) == level).select(id_col, *value_cols)
        write_csv(part, f"{path}/{level_col}={level}", single_file=True)
