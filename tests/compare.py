"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "team_leaders", "bds", "campaigns", "settings_sheet", "leads", "calls", "sale_orders", "collections",
    "followups", "call_scores", "crm_feed", "txn_feed", "collection_snapshots",
)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    def text(v):
        if v is None:
            return "\x00"
        if isinstance(v, dt.datetime) and v.time() == dt.time():
            return str(v.date())
        if isinstance(v, float):
            return f"{v:.6g}"
        return str(v)

    return tuple(text(v) for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)), key=_key)


def same(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            a = a.date() if isinstance(a, dt.datetime) and a.time() == dt.time() else a
            b = b.date() if isinstance(b, dt.datetime) and b.time() == dt.time() else b
        return a == b
    return a == b


def assert_same(spark_rows: pd.DataFrame, oracle_rows: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(spark_rows.columns) == list(oracle_rows.columns), (list(spark_rows.columns), list(oracle_rows.columns))
    a, b = rows_of(spark_rows), rows_of(oracle_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} oracle {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not (len(x) == len(y) and all(same(p, q, rel) for p, q in zip(x, y)))]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} oracle={bad[0][1]}"
