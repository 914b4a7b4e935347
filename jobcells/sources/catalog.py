"""Tables and views in the session catalog: read one by name or by query, save one by name.

Teams that keep the landed tables and the estimates in a metastore read them by their qualified
name (``schema.table``) or through a query, and publish intermediate results as tables or views
for people to query.  Both are plain catalog operations, so Catalyst still prunes columns and
pushes filters into the underlying files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_QUERY = re.compile(r"^\s*(\(|select\b|with\b|from\b|values\b|table\b)", re.IGNORECASE)


def scan_table(spark: SparkSession, name_or_query: str) -> DataFrame:
    """A catalog table or view by its (optionally schema-qualified) name, or the result of a query."""
    if _QUERY.match(name_or_query):
        return spark.sql(name_or_query)
    return spark.table(name_or_query)


def save_table(
    df: DataFrame,
    name: str,
    as_view: bool = False,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    schema: str | None = None,
) -> DataFrame:
    """Create or replace ``name`` as a table (written in full) or a temporary view (a named plan).

    ``schema`` is created first when given and the name is qualified with it.  ``path`` stores the
    table's files at that location (an external table); without it the catalog's warehouse is
    used.  Returns the saved table read back by name.
    """
    spark = df.sparkSession
    if as_view:
        if schema:
            raise ValueError("temporary views are not held in a schema")
        df.createOrReplaceTempView(name)
        return spark.table(name)
    qualified = f"{schema}.{name}" if schema else name
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(qualified)
    return spark.table(qualified)
