"""Versioned public releases: each (vintage, version) stored apart, with an index and a latest marker.

Layout under ``root``::

    data/vintage=<v>/version=<x>/write=<id>/   one folder per completed write
    _index/seq=<n>/                            one record per publish: (vintage, version, write)
    _latest/seq=<n>/                           one record per move of the latest marker: (vintage, version)

A publish writes a fresh folder, then appends its index record, then moves
the latest marker; readers follow the newest complete records.  A stop at
any point leaves the previous state readable, and replacing a version with
``overwrite`` never deletes the rows readers are using.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.sources.batches import PointerLog


class ReleaseExists(RuntimeError):
    """Publishing an existing (vintage, version) without ``overwrite``."""


class ReleaseStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.index_log = PointerLog(spark, f"{self.root}/_index")
        self.latest_log = PointerLog(spark, f"{self.root}/_latest")

    def index(self) -> list[dict]:
        """The current write of every published (vintage, version)."""
        current: dict[tuple, dict] = {}
        for entry in self.index_log.entries():
            current[(entry["vintage"], entry["version"])] = entry
        return [current[k] for k in sorted(current)]

    def _entry(self, vintage: int, version: str) -> dict | None:
        for e in self.index():
            if e["vintage"] == int(vintage) and e["version"] == version:
                return e
        return None

    def exists(self, vintage: int, version: str) -> bool:
        return self._entry(vintage, version) is not None

    def publish(self, df: DataFrame, vintage: int, version: str, overwrite: bool = False, latest: bool = True) -> dict:
        """Store a release; an existing (vintage, version) is only replaced with ``overwrite``."""
        if not version or any(ch in version for ch in "/=\\"):
            raise ValueError("version must be a plain, non-empty label")
        if self.exists(vintage, version) and not overwrite:
            raise ReleaseExists(f"release {vintage}/{version} exists; pass overwrite=True to replace it")
        write = uuid.uuid4().hex[:12]
        path = f"{self.root}/data/vintage={int(vintage)}/version={version}/write={write}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("errorifexists").parquet(path)
        rows = self.spark.read.parquet(path).count()
        entry = self.index_log.move({"vintage": int(vintage), "version": version, "write": write, "rows": rows})
        if latest:
            self.mark_latest(vintage, version)
        return entry

    def mark_latest(self, vintage: int, version: str) -> None:
        """Point the latest marker at a published release; nothing happens if it already is there."""
        if self._entry(vintage, version) is None:
            raise LookupError(f"no release {vintage}/{version}")
        cur = self.latest_log.current()
        if cur is None or (cur["vintage"], cur["version"]) != (int(vintage), version):
            self.latest_log.move({"vintage": int(vintage), "version": version})

    def _read_write(self, vintage: int, version: str, write: str) -> DataFrame:
        path = f"{self.root}/data/vintage={int(vintage)}/version={version}/write={write}"
        data = self.spark.read.schema(self.schema).parquet(path)
        return data.select(
            F.lit(int(vintage)).cast("int").alias("vintage"), F.lit(version).alias("version"), *self.schema.fieldNames()
        )

    def read(self, vintage: int, version: str) -> DataFrame:
        entry = self._entry(vintage, version)
        if entry is None:
            raise LookupError(f"no release {vintage}/{version}")
        return self._read_write(vintage, version, entry["write"])

    def read_latest(self) -> DataFrame:
        cur = self.latest_log.current()
        if cur is None:
            raise LookupError("no release has been marked latest")
        return self.read(cur["vintage"], cur["version"])

    def index_frame(self) -> DataFrame:
        """The release index as a DataFrame (vintage, version, rows, latest)."""
        cur = self.latest_log.current() or {}
        rows = [
            (e["vintage"], e["version"], e["rows"], e["vintage"] == cur.get("vintage") and e["version"] == cur.get("version"))
            for e in self.index()
        ]
        return self.spark.createDataFrame(rows, "vintage int, version string, rows long, latest boolean")
