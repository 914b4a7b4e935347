"""Ranges of masked cells against a plain search on small tables, and on the estimates themselves."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from jobcells.operators import bounds
from jobcells.plans import estimates

COUNTIES = {"59001": ["R1", "59000"], "59003": ["R1", "59000", "M1"], "59005": ["R2", "59000"]}
KINDS = {"R1": "region", "R2": "region", "M1": "metro", "59000": "state"}


def plain_ranges(cells):
    """Margin after margin, one cell at a time, until nothing changes."""
    ranges = {k: (min(0.0, jobs), math.inf) if masked else (jobs, jobs) for k, (jobs, masked) in cells.items()}
    groups = [((a, "10"), [k for k in cells if k[0] == a and k[1] != "10"]) for a in {k[0] for k in cells}]
    groups += [((p, i), [(c, i) for c, ps in COUNTIES.items() if p in ps and (c, i) in cells]) for p in KINDS for i in {k[1] for k in cells}]
    groups = [(t, m) for t, m in groups if t in cells and m]
    changed = True
    while changed:
        changed = False
        for total, members in groups:
            rest = cells[total][0] - sum(cells[m][0] for m in members)
            for cell in (total, *members):
                if not cells[cell][1]:
                    continue
                others = [m for m in members if m != cell]
                low, high = (sum(ranges[m][end] for m in others) for end in (0, 1))
                if cell == total:
                    new = rest + low, rest + high
                else:
                    new = ranges[total][0] - rest - high, ranges[total][1] - rest - low
                old = ranges[cell]
                ranges[cell] = max(old[0], new[0]), min(old[1], new[1])
                changed |= ranges[cell][0] > old[0] + 1e-9 or ranges[cell][1] < old[1] - 1e-9
    return {k: ranges[k] for k in cells if cells[k][1]}


def kept(spark, folder):
    numbers = itertools.count()

    def keep(df):
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    return keep


def test_equals_a_plain_search(spark, scratch_dir):
    draw, rows, expected = random.Random(12), [], {}
    for year in range(2001, 2013):
        cells = {}
        for area in (*COUNTIES, *KINDS):
            for code in ("10", "11", "21", "1"):
                if draw.random() < 0.9:
                    cells[area, code] = float(draw.randint(-2, 60)), draw.random() < 0.1 * (year - 2001)
        rows += [(year, KINDS.get(a, "county"), a, i, jobs if jobs else None, masked) for (a, i), (jobs, masked) in cells.items()]
        expected |= {(year, *k): v for k, v in plain_ranges(cells).items()}
    flags = spark.createDataFrame(rows, "year int, area_type string, area_id string, ind_code string, jobs double, final_flag boolean")
    areas = [(c[-3:], kind, a) for c, ps in COUNTIES.items() for kind, a in [("county", c), *((KINDS[p], p) for p in ps)]]
    membership = spark.createDataFrame(areas, "county_fips string, area_type string, area_id string")
    found = bounds.suppressed_cell_bounds(flags, membership, kept(spark, scratch_dir)).collect()
    assert len(found) == len(expected)
    for r in found:
        low, high = expected[r.year, r.area_id, r.ind_code]
        assert r.lower == pytest.approx(low, abs=0.01) and (r.upper if r.upper is not None else math.inf) == pytest.approx(high, abs=0.01)
        assert r.lower <= r.jobs and (r.upper is None or r.jobs <= r.upper)


def test_ranges_of_the_estimates_hold_the_true_figures(spark, small_dir):
    found = estimates.suppressed_cell_bounds(spark, small_dir)
    assert found.where("lower is null or lower > jobs or upper < jobs").isEmpty() and not found.isEmpty()
    assert found.count() == found.select("year", "area_type", "area_id", "ind_code").distinct().count()
