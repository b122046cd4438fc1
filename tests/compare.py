"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = ["monitoring_wide", "errorcodes_wide", "workbook_cells", "dictionary_cells"]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (1, str(x)) for x in row)


def same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """None when both hold the same multiset of rows (floats within tolerance), else a message."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    a = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{ra} != {rb}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return f"{ra} != {rb}"
            elif x != y:
                return f"{ra} != {rb}"
    return None
