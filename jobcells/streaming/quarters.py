"""Structured Streaming over landing quarterly records.

Records arrive as files in a landing folder.  Each micro-batch is handled
with ``foreachBatch``:

* the keyed table of current quarter versions absorbs the batch (a later
  correction replaces the earlier row; re-applying a batch changes nothing);
* the establishment years of every year the batch touched are rebuilt from
  that table and replace those year partitions (as a new version named by
  a manifest, so a stop mid-write leaves the previous version readable);
* optionally the payroll area cells of those years are rebuilt too.

All writes are idempotent per batch, and the stream's checkpoint records
which files each batch held, so a stopped stream restarts without losing or
doubling rows.  No row is ever too late: corrections of any age simply
rebuild their year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.operators import payroll, validation
from jobcells.sources.keyed import KeyedTable, VersionedPartitions
from jobcells.sources.tables import ESTABLISHMENT_QUARTERS

QUARTER_KEY = ["UI_ACCT_NUM", "RUN", "YEAR", "Quarter"]
YEAR_COLUMNS = ["year", "seasid", "naics6_code", "own_code", "county_fips", "avg_emp_annual", "tot_wages_annual", "tax_wages_annual"]


def landing_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Quarterly records landing as Parquet files in ``folder`` (explicit schema, oldest files first)."""
    reader = spark.readStream.schema(ESTABLISHMENT_QUARTERS).option("pathGlobFilter", file_glob).option(
        "latestFirst", "false"
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def _years_of(batch: DataFrame) -> list[int]:
    return sorted(r[0] for r in batch.select("YEAR").distinct().collect() if r[0] is not None)


ESTABLISHMENT_YEAR_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()), T.StructField("seasid", T.StringType()),
        T.StructField("naics6_code", T.StringType()), T.StructField("own_code", T.StringType()),
        T.StructField("county_fips", T.StringType()), T.StructField("lglname", T.StringType()),
        T.StructField("trdname", T.StringType()), T.StructField("pl_add", T.StringType()),
        T.StructField("pl_city", T.StringType()), T.StructField("pl_state", T.StringType()),
        T.StructField("pl_zip", T.StringType()), T.StructField("avg_emp_annual", T.DoubleType()),
        T.StructField("tot_wages_annual", T.DoubleType()), T.StructField("tax_wages_annual", T.DoubleType()),
    ]
)

AREA_CELL_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()), T.StructField("lvl", T.IntegerType()),
        T.StructField("area_type", T.StringType()), T.StructField("area_id", T.StringType()),
        T.StructField("naics", T.StringType()), T.StructField("employment", T.LongType()),
        T.StructField("wages", T.DoubleType()), T.StructField("largest_firm", T.LongType()),
        T.StructField("total_firms", T.LongType()),
    ]
)


class QuarterStreamState:
    """Tables a quarterly stream keeps up to date under ``root``; each is replaced a year at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.current = KeyedTable(spark, f"{self.root}/current_quarters", ESTABLISHMENT_QUARTERS, QUARTER_KEY, "received_at", "YEAR")
        self.years = VersionedPartitions(spark, f"{self.root}/establishment_years", ESTABLISHMENT_YEAR_SCHEMA, "year")
        self.cells = VersionedPartitions(spark, f"{self.root}/area_cells", AREA_CELL_SCHEMA, "year")

    def establishment_years(self) -> DataFrame:
        return self.years.read().select(*YEAR_COLUMNS)

    def area_cells(self) -> DataFrame:
        return self.cells.read()

    def rebuild_years(self, years: Iterable[int]) -> None:
        """Rebuild the establishment years of ``years`` from the current quarter versions."""
        years = list(years)
        est = payroll.annualize_quarters(self.current.read(partitions=years))
        self.years.replace(est, years)

    def rebuild_cells(self, years: Iterable[int], legacy: DataFrame, tree: DataFrame, membership: DataFrame, editions) -> None:
        """Rebuild the payroll area cells of ``years`` (legacy rows of those years included)."""
        years = list(years)
        quarterly = self.years.read(partitions=years)
        old = payroll.legacy_establishment_years(legacy).where(F.col("year").isin(*years))
        listing = payroll.attach_industry_hierarchy(payroll.stack_establishment_eras(quarterly, old), tree, editions)
        cells = payroll.area_rollup(payroll.county_cells(payroll.ownership_cells(listing)), membership)
        self.cells.replace(cells, years)


def run_quarter_stream(
    stream: DataFrame,
    state: QuarterStreamState,
    checkpoint: str,
    cells_inputs: tuple | None = None,
    available_now: bool = True,
):
    """Start the stream that keeps ``state`` current; with ``available_now`` it stops once caught up.

    ``cells_inputs`` = (legacy, tree, membership, editions) also keeps the
    payroll area cells of every touched year current.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        years = _years_of(batch)
        if not years:
            return
        state.current.merge(batch)
        state.rebuild_years(years)
        if cells_inputs is not None:
            state.rebuild_cells(years, *cells_inputs)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_quarantine_stream(
    stream: DataFrame, tree: DataFrame, editions, root: str, checkpoint: str, available_now: bool = True
):
    """Route each landing batch: quarantined rows (with reason) and usable rows to their own tables.

    Each batch is written to ``epoch=<id>`` partitions with overwrite, so a
    replayed batch replaces its own earlier attempt.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        flagged = validation.with_reason(batch, tree, editions).withColumn("epoch", F.lit(int(epoch)))
        flagged = flagged.persist()
        try:
            for name, part in (("quarantined", validation.quarantined), ("usable", validation.usable)):
                rows = part(flagged.drop("epoch")).withColumn("epoch", F.lit(int(epoch)))
                (
                    rows.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("epoch")
                    .parquet(f"{root}/{name}")
                )
            counts = validation.reason_counts(flagged).withColumn("epoch", F.lit(int(epoch)))
            counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(
                f"{root}/reason_counts"
            )
        finally:
            flagged.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
