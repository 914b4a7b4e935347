"""Iterative complementary suppression against a brute-force loop over the same flags."""

from __future__ import annotations

import math

from jobcells.plans import estimates
from jobcells.sources.tables import read_table


def brute_force(flags, membership):
    cells = {(r.year, r.area_id, r.ind_code): r for r in flags.itertuples(index=False)}
    masked = {k: bool(r.primary_flag) for k, r in cells.items()}
    rounds = {k: 0 for k, m in masked.items() if m}
    county_of = {r.area_id: r.county_fips for r in membership.itertuples(index=False) if r.area_type == "county"}
    parents = {}
    for r in membership.itertuples(index=False):
        if r.area_type in ("region", "state"):
            parents.setdefault(r.county_fips, set()).add(r.area_id)

    def order(k):
        jobs = cells[k].jobs
        missing = jobs is None or (isinstance(jobs, float) and math.isnan(jobs))
        return (missing, 0.0 if missing else jobs, k[2], k[1])

    rnd = 0
    while True:
        rnd += 1
        picks = set()
        groups = {}
        for k, r in cells.items():
            groups.setdefault((r.year, r.area_id, r.ind_lvl), []).append(k)
        for members in groups.values():
            if sum(masked[k] for k in members) == 1:
                free = [k for k in members if not masked[k]]
                if free:
                    picks.add(min(free, key=order))
        margins = {}
        for k in cells:
            county = county_of.get(k[1])
            for parent in parents.get(county, ()) if county else ():
                margins.setdefault((k[0], k[2], parent), []).append(k)
        for (year, code, parent), members in margins.items():
            own = (year, parent, code)
            if own in cells and not masked[own] and sum(masked[k] for k in members) == 1:
                free = [k for k in members if not masked[k]]
                if free:
                    picks.add(min(free, key=order))
        if not picks:
            return masked, rounds
        for k in picks:
            masked[k] = True
            rounds[k] = rnd


def test_iterative_suppression_matches_brute_force(spark, small_dir):
    flags = estimates.suppression_flags(spark, small_dir).toPandas()
    membership = read_table(spark, small_dir, "area_counties").toPandas()
    masked, rounds = brute_force(flags, membership)
    got = estimates.iterative_complementary_suppression(spark, small_dir).toPandas()
    assert len(got) == len(flags)
    for r in got.itertuples(index=False):
        k = (r.year, r.area_id, r.ind_code)
        assert bool(r.masked) == masked[k], k
        expected_round = rounds.get(k)
        assert (None if r.mask_round is None or (isinstance(r.mask_round, float) and math.isnan(r.mask_round)) else int(r.mask_round)) == expected_round, k
