"""Catalog tables and views: saved by name, read back by name or by query, whole and unchanged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from jobcells.sources.catalog import save_table, scan_table
from jobcells.sources.tables import read_table
from tests.compare import assert_same_rows


def test_view_and_query(spark, small_dir):
    cells = read_table(spark, small_dir, "published_cells")
    save_table(cells, "public_cells_view", as_view=True)
    assert_same_rows(scan_table(spark, "public_cells_view"), cells.toPandas())
    by_query = scan_table(
        spark, "  select year, count(*) as cells from public_cells_view where own_code = '5' group by year"
    )
    expected = cells.where(F.col("own_code") == "5").groupBy("year").agg(F.count(F.lit(1)).alias("cells"))
    assert_same_rows(by_query, expected.toPandas())
    assert scan_table(spark, "(SELECT 1 AS one)").first().one == 1


def test_external_table_in_a_schema(spark, small_dir, scratch_dir):
    cells = read_table(spark, small_dir, "published_cells")
    location = os.path.join(scratch_dir, "cells_by_year")
    saved = save_table(cells, "cells_by_year", path=location, partition_by=["year"], schema="estimates_review")
    assert os.path.isdir(location)
    assert_same_rows(saved, cells.toPandas())
    again = save_table(cells.where(F.col("year") >= 2020), "cells_by_year", path=location, schema="estimates_review")
    assert again.count() == cells.where(F.col("year") >= 2020).count()
    assert scan_table(spark, "estimates_review.cells_by_year").count() == again.count()
