"""Append-only tables that survive a stop part-way through a load.

Every load writes its rows into a partition of its own (``batch=<id>``,
below the table's business partitions) and afterwards commits a small
marker record under ``_batches``.  Readers only see batches whose marker
exists, so an interrupted load is invisible and a rerun neither loses nor
doubles rows.  Markers also remember which landed files or keys a batch
holds, which lets the next load skip them.

The same commit-after-write idea gives the pointer log used for "latest"
markers: each move appends a numbered record, and readers take the highest
complete one, so the previous pointer stays readable until the new one is
fully written.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.sources.stages import path_exists

BATCH_COL = "batch"


def _write_records(spark: SparkSession, path: str, records: list[dict]) -> None:
    rows = [(json.dumps(r, sort_keys=True),) for r in records] or [("{}",)]
    spark.createDataFrame(rows, "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_records(spark: SparkSession, path: str) -> list[dict]:
    """Records of every complete marker below ``path`` (metadata only: a handful per load)."""
    if not path_exists(spark, path):
        return []
    df = spark.read.option("recursiveFileLookup", "true").text(path)
    return [json.loads(r[0]) for r in df.collect() if r[0] and r[0] != "{}"]


class BatchTable:
    """A Parquet table built from committed batches."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    @property
    def marker_dir(self) -> str:
        return f"{self.root}/_batches"

    def markers(self) -> list[dict]:
        return _read_records(self.spark, self.marker_dir)

    def committed_batches(self) -> list[str]:
        return sorted({m["batch"] for m in self.markers() if "batch" in m})

    def append(self, df: DataFrame, note: dict | None = None, batch_id: str | None = None) -> str:
        """Write ``df`` as one new batch and commit it; returns the batch id."""
        batch = batch_id or f"b{time.strftime('%Y%m%d%H%M%S')}{uuid.uuid4().hex[:8]}"
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(
            BATCH_COL, F.lit(batch)
        )
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, BATCH_COL)
            .parquet(self.root)
        )
        self.commit(batch, note or {})
        return batch

    def commit(self, batch: str, note: dict) -> None:
        record = {"batch": batch, "committed_at": time.time(), **note}
        _write_records(self.spark, f"{self.marker_dir}/{batch}", [record])

    def read(self) -> DataFrame:
        """Rows of committed batches only, with the declared schema (partition columns included)."""
        batches = self.committed_batches()
        full = T.StructType(self.schema.fields + [T.StructField(BATCH_COL, T.StringType())])
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        data = self.spark.read.schema(full).option("basePath", self.root).parquet(self.root)
        return data.where(F.col(BATCH_COL).isin(*batches)).select(*self.schema.fieldNames())


class PointerLog:
    """A sequence of small records; the current one is the last completely written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def entries(self) -> list[dict]:
        return sorted(_read_records(self.spark, self.root), key=lambda r: r["seq"])

    def current(self) -> dict | None:
        entries = self.entries()
        return entries[-1] if entries else None

    def move(self, record: dict) -> dict:
        entries = self.entries()
        seq = entries[-1]["seq"] + 1 if entries else 1
        full = {"seq": seq, "moved_at": time.time(), **record}
        _write_records(self.spark, f"{self.root}/seq={seq:012d}", [full])
        return full


def list_files(spark: SparkSession, pattern: str) -> list[dict]:
    """Landed files matching a path or glob, at any depth, with size and modification time (metadata only).

    ``root`` is the folder below which names like ``YEAR=2020`` are columns.
    Files and folders that start with ``_`` or ``.`` are not data.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []

    def visit(status, root: str) -> None:
        if not status.isDirectory():
            out.append({"path": status.getPath().toString(), "size": status.getLen(), "mtime": status.getModificationTime(), "root": root})
            return
        for child in fs.listStatus(status.getPath()):
            if not child.getPath().getName().startswith(("_", ".")):
                visit(child, root)

    for status in fs.globStatus(path) or []:
        top = status.getPath()
        visit(status, (top if status.isDirectory() else top.getParent()).toString())
    return sorted(out, key=lambda f: f["path"])
