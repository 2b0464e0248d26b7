"""Comparison of a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("yellow_trips", "fhvhv_trips", "taxi_zones", "landed_files", "load_runs")


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table().to_pandas(date_as_object=True)


def _norm(v):
    """Plain Python value of a pandas cell: NULL-likes to None, arrays to tuples, numpy scalars unwrapped."""
    if v is None or (not hasattr(v, "ndim") and (v is pd.NA or v is pd.NaT)):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, round(v, 4) if isinstance(v, float) else (str(v) if v is not None else ""))
                 for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, atol=1e-6, rtol=1e-9,
                     loose: dict | None = None):
    """Multiset equality with float tolerance; `loose` gives a wider tolerance per column."""
    columns = list(columns or expected.columns)
    assert list(actual.columns[: len(columns)]) == columns or set(columns) <= set(actual.columns)
    a = sorted(rows(actual, columns), key=_sort_key)
    e = sorted(rows(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    loose = loose or {}
    for ra, re_ in zip(a, e):
        for name, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, f"{name}: {va} != {ve} in {ra} vs {re_}"
                    continue
                tol = loose.get(name, atol)
                assert abs(float(va) - float(ve)) <= tol + rtol * abs(float(ve)), f"{name}: {va} != {ve} in {ra} vs {re_}"
            else:
                assert va == ve, f"{name}: {va!r} != {ve!r} in {ra} vs {re_}"
