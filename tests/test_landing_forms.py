"""The same landed data as one file, a folder of parts or a partitioned folder gives the same result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobcells.plans import production
from jobcells.plans.streaming import streaming_quarantine_quarters
from jobcells.sources.files import scan_csv, write_csv
from jobcells.sources.ingest import load_new_files
from jobcells.sources.releases import ReleaseStore
from jobcells.sources.tables import ESTABLISHMENT_QUARTERS


def test_stream_reads_a_folder_of_part_files(spark, small_dir, scratch_dir):
    rows = spark.read.parquet(f"{small_dir}/establishment_quarters.parquet")
    rows.repartition(3).write.parquet(f"{scratch_dir}/establishment_quarters.parquet")
    spark.read.parquet(f"{small_dir}/industry_tree.parquet").write.parquet(f"{scratch_dir}/industry_tree.parquet")
    one, parts = streaming_quarantine_quarters(spark, small_dir), streaming_quarantine_quarters(spark, scratch_dir)
    assert one.count() == parts.count() > 0
    assert one.exceptAll(parts).isEmpty()


def test_stream_without_bad_rows_is_empty(spark, small_dir, scratch_dir):
    rows = spark.read.parquet(f"{small_dir}/establishment_quarters.parquet")
    rows.limit(0).write.parquet(f"{scratch_dir}/establishment_quarters.parquet")
    spark.read.parquet(f"{small_dir}/industry_tree.parquet").write.parquet(f"{scratch_dir}/industry_tree.parquet")
    assert streaming_quarantine_quarters(spark, scratch_dir).count() == 0


def test_partitioned_landing_loads_once_by_any_path(spark, small_dir, scratch_dir):
    rows = spark.read.parquet(f"{small_dir}/establishment_quarters.parquet").where("YEAR >= 2022")
    rows.write.partitionBy("YEAR").parquet(f"{scratch_dir}/landed")
    for target in (f"file:{scratch_dir}/table", f"{scratch_dir}/table"):  # the second load finds nothing new
        table = load_new_files(spark, f"{scratch_dir}/landed", target, ESTABLISHMENT_QUARTERS, ["YEAR"]).read()
        assert table.count() == rows.count()
        assert table.groupBy("YEAR").count().exceptAll(rows.groupBy("YEAR").count()).isEmpty()


def test_quoted_csv_fields_survive(spark, scratch_dir):
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType())])
    rows = [('the "big" farm, inc', 1), ("two\nlines", 2), (None, 3)]  # made up for this test
    write_csv(spark.createDataFrame(rows, schema), f"{scratch_dir}/csv")
    back = scan_csv(spark, f"{scratch_dir}/csv", schema, multi_line=True)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_annual_run_resumes_between_release_and_marker(spark, small_dir, scratch_dir, monkeypatch):
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as broken:
        broken.setattr(ReleaseStore, "mark_latest", stop)
        with pytest.raises(InterruptedError):
            production.annual_production_run(spark, small_dir, run_dir=scratch_dir)
    summary = production.annual_production_run(spark, small_dir, run_dir=scratch_dir)
    counts = dict(map(tuple, summary.collect()))
    assert counts["release"] > 0 and min(counts.values()) > 0
    matrix = spark.read.option("header", True).csv(f"{scratch_dir}/exports/indicator_matrix")
    assert matrix.where(F.col("source") == "vendor").count() > 0
