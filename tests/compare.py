"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("transfers", "transfer_messages", "alert_log", "fx_quotes", "pay_channels", "pay_agents",
          "dest_places")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return ts.isoformat()
    if hasattr(v, "isoformat"):
        try:
            return pd.Timestamp(v).tz_localize("UTC").isoformat() if getattr(v, "tzinfo", None) is None \
                else pd.Timestamp(v).tz_convert("UTC").isoformat()
        except Exception:
            return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple("" if x is None else str(x) for x in r))


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    left = spark_df.toPandas()
    cols = list(left.columns)
    assert cols == list(duck_df.columns), (cols, list(duck_df.columns))
    a, b = rows(left, cols), rows(duck_df, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
