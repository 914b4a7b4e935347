"""Streaming jobs: landing in several files, stopping and restarting, ends where one batch run ends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobcells.operators import payroll
from jobcells.plans import estimates
from jobcells.sources.tables import read_table
from jobcells.streaming import quarters as qs
from tests.compare import assert_same_rows
from tests.test_loading import land_in_pieces


def test_stream_restart_matches_batch_result(spark, small_dir, scratch_dir, monkeypatch):
    source = read_table(spark, small_dir, "establishment_quarters")
    land_in_pieces(spark, source, f"{scratch_dir}/landing", "received_at", ["2017-01-01", "2021-01-01"])
    landing = f"{scratch_dir}/landing"
    t_tree = read_table(spark, small_dir, "industry_tree")
    inputs = (read_table(spark, small_dir, "legacy_establishments"), t_tree,
              read_table(spark, small_dir, "area_counties"), payroll.industry_editions(t_tree))
    state = qs.QuarterStreamState(spark, f"{scratch_dir}/state")
    checkpoint = f"{scratch_dir}/checkpoint"

    def stream():
        return spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")

    # The second micro-batch fails part-way: its rows were merged but the years not rebuilt.
    calls = {"n": 0}
    original = qs.QuarterStreamState.rebuild_years

    def failing(self, years):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped")
        return original(self, years)

    monkeypatch.setattr(qs.QuarterStreamState, "rebuild_years", failing)
    query = qs.run_quarter_stream(stream(), state, checkpoint, inputs)
    with pytest.raises(Exception):
        query.awaitTermination()
    monkeypatch.undo()

    query = qs.run_quarter_stream(stream(), state, checkpoint, inputs)
    query.awaitTermination()

    batch_cells = estimates.wage_salary_estimates(spark, small_dir).where(F.col("year") >= 2013)
    assert_same_rows(state.area_cells(), batch_cells.toPandas())
    current = payroll.annualize_quarters(payroll.current_quarter_versions(source))
    assert_same_rows(state.establishment_years(), current.select(*qs.YEAR_COLUMNS).toPandas())
