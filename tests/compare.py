"""Comparison of a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "establishment_quarters", "legacy_establishments", "industry_tree", "area_counties", "nonemployer_counts",
    "published_cells", "indicator_observations", "series_labels", "farm_census", "population_by_age",
    "county_demographics", "workforce_flows", "state_payroll_extract",
]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_values(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) if pd.Timestamp(a).tzinfo or pd.Timestamp(b).tzinfo else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, max_report: int = 5) -> None:
    """Same multiset of rows (column order taken from the Spark result), numbers within tolerance."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    g = sorted(rows_of(got, cols), key=_sort_key)
    e = sorted(rows_of(expected, cols), key=_sort_key)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    bad = []
    for x, y in zip(g, e):
        if not all(same_values(a, b) for a, b in zip(x, y)):
            bad.append((x, y))
            if len(bad) >= max_report:
                break
    assert not bad, "rows differ:\n" + "\n".join(f"got {x}\nexp {y}" for x, y in bad)
