"""Shared test helpers: data folders, DuckDB reference runs and multiset comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_run(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, columns: list[str] | None = None) -> list[str]:
    """Multiset comparison on the reference's columns; returns a list of problems (empty = equal)."""
    cols = columns or list(ref_pdf.columns)
    problems = []
    missing = [c for c in cols if c not in spark_pdf.columns]
    if missing:
        return [f"missing columns {missing}"]
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(ref_pdf, cols), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    if only_a or only_b:
        problems.append(f"only in spark {only_a}; only in reference {only_b}")
    return problems
