"""Materialized stages.

A stage is a DataFrame written once as a Parquet table and read back, which
cuts the lineage for every later consumer.  A stage whose folder already
holds a complete write (the committer's ``_SUCCESS`` marker) is reused, so a
run that stopped part-way resumes from its last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table folder is complete when its write committed (``_SUCCESS`` present)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def materialize(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
    reuse: bool = True,
) -> DataFrame:
    """Write ``build()`` to ``path`` unless a complete copy is there; return the table read back.

    The read uses the built frame's schema, so no pass over file footers is needed.
    """
    df = build()
    if not (reuse and is_complete(spark, path)):
        write_table(df, path, partition_by)
    if partition_by:
        return spark.read.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
