"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import math

from jobcells.plans import quality, quality_sql
from tests.compare import duckdb_result


def test_distinct_establishments_within_five_percent(spark, mid_dir):
    got = {(r["year"], r["area_type"], r["area_id"]): r["establishments"]
           for r in quality.approx_distinct_establishments(spark, mid_dir).collect()}
    exact = duckdb_result(mid_dir, quality_sql.EXACT_DISTINCT_ESTABLISHMENTS_SQL)
    assert len(got) == len(exact)
    for rec in exact.itertuples(index=False):
        est = got[(rec.year, rec.area_type, rec.area_id)]
        limit = 1 if rec.establishments < 20 else 0.05 * rec.establishments
        assert abs(est - rec.establishments) <= limit


def test_size_quantiles_within_rank_error(spark, mid_dir):
    got = {(r["year"], r["sector_code"]): r for r in quality.approx_establishment_size_quantiles(spark, mid_dir).collect()}
    sizes = duckdb_result(mid_dir, quality_sql.ESTABLISHMENT_SIZES_SQL)
    assert len(got) == sizes.groupby(["year", "sector_code"]).ngroups
    for (year, sector), grp in sizes.groupby(["year", "sector_code"]):
        values = sorted(grp["avg_emp_annual"])
        n = len(values)
        row = got[(year, sector)]
        assert row["n"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            # the sums behind each size may differ in their last bits between engines
            positions = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-9, abs_tol=1e-9)]
            assert positions and min(abs(p - target) for p in positions) <= tol
