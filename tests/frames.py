"""Comparing query results as multisets of rows, with a tolerance for floating point."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return None if pd.isna(v) else "nan"
        return ("f", float(f"{f:.9g}"))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def rows_of_duckdb(sql: str, folder: str, tables: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW \"{t}\" AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return Counter(tuple(_norm(x) for x in row) for row in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only left: {only_a}\nonly right: {only_b}"
