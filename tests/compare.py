"""Comparison of a Spark result with the DuckDB result of the SQL that states it."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["indicator_catalog", "economies", "series_registry", "observations", "series_batches",
          "forecast_surveys", "survey_pages"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        v = v.item()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).isoformat()
        except (TypeError, ValueError):
            return str(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def differences(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9,
                limit: int = 10) -> list[str]:
    """Human-readable differences between two frames matched on ``key``."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(actual.columns)} != {list(expected.columns)}")
        return problems
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} != {len(expected)}")
    a = {tuple(_norm(v) for v in r[:len(key)]): r for r in rows_of(actual, key + [c for c in actual.columns
                                                                                  if c not in key])}
    e = {tuple(_norm(v) for v in r[:len(key)]): r for r in rows_of(expected, key + [c for c in expected.columns
                                                                                    if c not in key])}
    names = key + [c for c in actual.columns if c not in key]
    for k in sorted(set(a) | set(e), key=str):
        if k not in a:
            problems.append(f"missing {k}")
        elif k not in e:
            problems.append(f"unexpected {k}")
        else:
            for name, x, y in zip(names, a[k], e[k]):
                if isinstance(x, float) or isinstance(y, float):
                    if x is None or y is None:
                        same = x is None and y is None
                    else:
                        same = math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
                else:
                    same = x == y
                if not same:
                    problems.append(f"{k} {name}: {x!r} != {y!r}")
        if len(problems) >= limit:
            break
    return problems
