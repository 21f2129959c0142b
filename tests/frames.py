"""Comparing query results: same rows in any order, doubles equal within a relative tolerance."""

from __future__ import annotations

import math

import pandas as pd

TABLES = ("land_alloc", "region_ref", "basin_ref", "observed_cover", "projected_land", "projected_land_aez", "compared_alloc",
          "run_pairs")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB with each table registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    found = con.execute(sql)
    return as_given([c[0] for c in found.description], found.fetchall())


def as_given(columns, rows) -> pd.DataFrame:
    """Rows as a frame that keeps null and NaN apart."""
    return pd.DataFrame([tuple(r) for r in rows], columns=columns, dtype=object)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, v) if math.isfinite(v) else (4, str(v))
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (3, str(v))


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((k, round(v, 6) if isinstance(v, float) else v) for k, v in row)


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Rows of ``actual`` equal rows of ``expected`` as multisets (column names must match).

    Spark frames are collected, so that null and NaN differ.
    """
    actual, expected = (x if isinstance(x, pd.DataFrame) else as_given(x.columns, x.collect()) for x in (actual, expected))
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual, actual.columns), key=_sort_key)
    e = sorted(rows_of(expected, expected.columns), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for col, va, ve in zip(actual.columns, ra, re_):
            if va[0] == 1 and ve[0] == 1:
                assert math.isclose(va[1], ve[1], rel_tol=rel, abs_tol=abs_tol), (i, col, ra, re_)
            else:
                assert va == ve, (i, col, ra, re_)
