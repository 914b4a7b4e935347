"""Tables whose partitions are replaced as a whole, and the keyed table built on them.

``VersionedPartitions`` keeps rows in ``data/<partition>=<value>/version=<id>/``.
Replacing partitions writes them as a new version and then appends a
manifest naming the current version of every partition (an empty partition
is simply a version without rows).  Readers follow the latest complete
manifest, so a stopped replacement leaves the previous state intact and
nothing has to be deleted in place.

``KeyedTable`` keeps the latest-received version of each key.  Because the
winner of a key is the row with the greatest ``received_at`` (identical
copies aside), merging batches in any split or order, or a batch twice,
gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.sources.batches import PointerLog
from jobcells.sources.stages import path_exists

VERSION_COL = "version"


def latest_versions(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (an ordinary, partially aggregated groupBy)."""
    others = [c for c in df.columns if c not in key]
    agg = df.groupBy(*key).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return agg.select(*key, "_row.*").select(*df.columns)


class VersionedPartitions:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_col = partition_col
        self.manifests = PointerLog(spark, f"{self.root}/_manifests")

    def current(self) -> dict[str, str]:
        m = self.manifests.current()
        return dict(m["partitions"]) if m else {}

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        current = self.current()
        if partitions is not None:
            wanted = {str(p) for p in partitions}
            current = {p: v for p, v in current.items() if p in wanted}
        data_path = f"{self.root}/data"
        if not current or not path_exists(self.spark, data_path):
            return self.spark.createDataFrame([], self.schema)
        full = T.StructType(self.schema.fields + [T.StructField(VERSION_COL, T.StringType())])
        data = self.spark.read.schema(full).option("basePath", data_path).parquet(data_path)
        pairs = F.struct(F.col(self.partition_col).cast("string"), F.col(VERSION_COL))
        chosen = [F.struct(F.lit(p), F.lit(v)) for p, v in current.items()]
        return data.where(pairs.isin(*chosen)).select(*self.schema.fieldNames())

    def replace(self, df: DataFrame, partitions: Sequence) -> None:
        """Make ``df`` the whole content of ``partitions`` (rows outside them are an error)."""
        wanted = sorted({str(p) for p in partitions})
        version = f"v{uuid.uuid4().hex[:12]}"
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        (
            rows.withColumn(VERSION_COL, F.lit(version))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.partition_col, VERSION_COL)
            .parquet(f"{self.root}/data")
        )
        current = self.current()
        current.update({p: version for p in wanted})
        self.manifests.move({"partitions": sorted(current.items())})


class KeyedTable:
    """Current version of each key, partitioned by ``partition_col`` (a key column)."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str], order: str, partition_col: str):
        self.key = list(key)
        self.order = order
        self.partition_col = partition_col
        self.parts = VersionedPartitions(spark, root, schema, partition_col)

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        return self.parts.read(partitions)

    def merge(self, batch: DataFrame) -> list[str]:
        """Merge a batch; the partitions it touches are rebuilt from their current rows and the batch."""
        schema = self.parts.schema
        batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        touched = sorted(str(r[0]) for r in batch.select(self.partition_col).distinct().collect())
        if not touched:
            return []
        before = self.read(partitions=touched)
        merged = latest_versions(before.unionByName(batch), self.key, self.order)
        self.parts.replace(merged, touched)
        return touched
