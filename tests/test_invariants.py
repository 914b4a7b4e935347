"""Properties every run must hold: unique keys, totals that add up, no recoverable cell, and the same
result however the work is partitioned."""

from __future__ import annotations

import ast
import os

import pytest
from pyspark.sql import functions as F

from jobcells.operators import agriculture
from jobcells.plans.run import EstimatesRun
from tests.compare import assert_same_rows

PACKAGE = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "jobcells")


@pytest.fixture(scope="module")
def run(spark, small_dir):
    return EstimatesRun(spark, small_dir)


def duplicated(df, key):
    return df.groupBy(*key).count().where(F.col("count") > 1).count()


def test_cell_keys_are_unique(run):
    assert duplicated(run.county_cells(), ["year", "lvl", "county_fips", "naics"]) == 0
    assert duplicated(run.area_cells(), ["year", "lvl", "area_type", "area_id", "naics"]) == 0
    assert duplicated(run.combined(), ["year", "lvl", "area_type", "area_id", "naics"]) == 0
    assert duplicated(run.suppression_flags(), ["year", "area_type", "area_id", "ind_lvl", "ind_code", "own_code"]) == 0


def test_level_one_cells_add_up_to_the_all_industry_total(run):
    cells = run.county_cells()
    level_one = cells.where(F.col("lvl") == 1).groupBy("year", "county_fips").agg(
        F.sum("employment").alias("parts"), F.sum("total_firms").alias("part_firms")
    )
    total = cells.where(F.col("lvl") == 0).select("year", "county_fips", "employment", "total_firms")
    joined = total.join(level_one, ["year", "county_fips"], "full_outer")
    assert joined.count() == total.count() > 0
    off = joined.where(
        (F.abs(F.col("employment") - F.col("parts")) > 1e-6) | (F.col("total_firms") != F.col("part_firms"))
    )
    assert off.count() == 0


def test_no_group_of_two_or_more_cells_keeps_exactly_one_masked_cell(run):
    groups = run.suppression_flags().groupBy("year", "area_id", "ind_lvl").agg(
        F.count(F.lit(1)).alias("cells"), F.sum(F.col("final_flag").cast("int")).alias("masked")
    )
    assert groups.where(F.col("masked") > 0).count() > 0
    assert groups.where((F.col("cells") >= 2) & (F.col("masked") == 1)).count() == 0


def test_farm_jobs_of_all_counties_reach_the_cells(run):
    farm = agriculture.farm_employment(run.tables.farm_census)
    cells = agriculture.add_farm_jobs(run.combined(), farm, run.tables.area_counties)
    assert duplicated(cells, ["year", "lvl", "area_type", "area_id", "naics"]) == 0
    held = dict(cells.where("area_type = 'county'").groupBy("year").agg(F.sum("ag_jobs")).collect())
    given = dict(farm.where("county_code <> '000'").groupBy("year").agg(F.sum("farm_jobs")).collect())
    assert held == pytest.approx(given)


def test_release_does_not_depend_on_partitioning(spark, small_dir, run):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        other = EstimatesRun(spark, small_dir).release().toPandas()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert_same_rows(run.release(), other)


PYTHON_ON_EXECUTORS = {"udf", "pandas_udf", "mapInPandas", "mapInArrow", "applyInPandas", "applyInPandasWithState"}


def test_python_runs_on_executors_only_in_the_archive_reader():
    users = set()
    for folder, subfolders, files in os.walk(PACKAGE):
        if folder == PACKAGE and "llm" in subfolders:  # the optional corpus operators run Python by design
            subfolders.remove("llm")
        for name in files:
            if name.endswith(".py"):
                path = os.path.join(folder, name)
                tree = ast.parse(open(path).read())
                names = {n.attr for n in ast.walk(tree) if isinstance(n, ast.Attribute)}
                names |= {n.id for n in ast.walk(tree) if isinstance(n, ast.Name)}
                if names & PYTHON_ON_EXECUTORS:
                    users.add(os.path.relpath(path, PACKAGE))
    assert users == {os.path.join("sources", "archives.py")}
