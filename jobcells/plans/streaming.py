"""Named streaming jobs: quarterly records read as a stream of landed files, run until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcells.operators import payroll, validation
from jobcells.session import new_work_dir
from jobcells.sources.stages import is_folder
from jobcells.sources.tables import ESTABLISHMENT_QUARTERS, Landed
from jobcells.streaming import quarters as qs

LANDED_FILE = "establishment_quarters.parquet"


def _stream(spark: SparkSession, tables_dir: str, landing_glob: str) -> DataFrame:
    """The landed table as a stream, be it one file, several matching the glob, or a folder of part files."""
    folder = f"{tables_dir}/{landing_glob}"
    if is_folder(spark, folder):
        return qs.landing_stream(spark, folder)
    return qs.landing_stream(spark, tables_dir, landing_glob)


def streaming_establishment_years(
    spark: SparkSession, tables_dir: str, root: str | None = None, landing_glob: str = LANDED_FILE
) -> DataFrame:
    """Annual establishment totals kept current as quarterly records and corrections land."""
    root = root or new_work_dir(spark, "stream_years")
    state = qs.QuarterStreamState(spark, root)
    query = qs.run_quarter_stream(_stream(spark, tables_dir, landing_glob), state, f"{root}/_checkpoint")
    query.awaitTermination()
    return state.establishment_years()


def streaming_payroll_cells(
    spark: SparkSession, tables_dir: str, root: str | None = None, landing_glob: str = LANDED_FILE
) -> DataFrame:
    """Payroll area cells of the quarterly years kept current as records land."""
    root = root or new_work_dir(spark, "stream_cells")
    t = Landed(spark, tables_dir)
    tree = t.industry_tree
    inputs = (t.legacy_establishments, tree, t.area_counties, payroll.industry_editions(tree))
    state = qs.QuarterStreamState(spark, root)
    query = qs.run_quarter_stream(_stream(spark, tables_dir, landing_glob), state, f"{root}/_checkpoint", inputs)
    query.awaitTermination()
    return state.area_cells().where(F.col("year") >= 2013)


def streaming_quarantine_quarters(
    spark: SparkSession, tables_dir: str, root: str | None = None, landing_glob: str = LANDED_FILE
) -> DataFrame:
    """Quarantined records (with reason) routed as they land; usable rows flow to their own table."""
    root = root or new_work_dir(spark, "stream_quarantine")
    tree = Landed(spark, tables_dir).industry_tree
    editions = payroll.industry_editions(tree)
    query = qs.run_quarantine_stream(_stream(spark, tables_dir, landing_glob), tree, editions, root, f"{root}/_checkpoint")
    query.awaitTermination()
    none = spark.createDataFrame([], ESTABLISHMENT_QUARTERS)
    schema = validation.quarantined(validation.with_reason(none, tree, editions)).schema
    return spark.read.schema(schema).parquet(f"{root}/quarantined").select(*schema.fieldNames())
