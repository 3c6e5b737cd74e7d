"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("price_bars", "vol_bars", "instruments", "macro_daily", "breadth_quotes",
          "dominance_daily", "garch_fits", "garch_sigma")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with every input table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str] | None,
         tol: float = 1e-9) -> list[str]:
    """Differences between two result frames, matched on ``key`` (or as sorted multisets)."""
    problems = []
    cols = list(spark_pdf.columns)
    if sorted(cols) != sorted(duck_pdf.columns):
        return [f"columns differ: {cols} vs {list(duck_pdf.columns)}"]
    a, b = rows(spark_pdf, cols), rows(duck_pdf, cols)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    keyf = (lambda r: tuple(repr(r[cols.index(k)]) for k in key)) if key else (lambda r: tuple(map(repr, r)))
    da = {}
    for r in a:
        da.setdefault(keyf(r), []).append(r)
    db = {}
    for r in b:
        db.setdefault(keyf(r), []).append(r)
    for k in sorted(set(da) | set(db))[:100000]:
        ra, rb = da.get(k, []), db.get(k, [])
        if len(ra) != len(rb):
            problems.append(f"key {k}: {len(ra)} vs {len(rb)} rows")
            continue
        for x, y in zip(sorted(ra, key=repr), sorted(rb, key=repr)):
            bad = [c for c, u, v in zip(cols, x, y) if not _close(u, v, tol)]
            if bad:
                problems.append(f"key {k}: {bad} {x} vs {y}")
        if len(problems) > 20:
            break
    return problems
