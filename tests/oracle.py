"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

import larder.plans

SQL_DIR = Path(larder.plans.__file__).resolve().parent / "sql"
TABLES = ["us_cities", "customer_data", "customer_address", "customer_survey", "supplier_info", "recipe",
          "website_activity", "session_login", "customer", "orders", "lineitem", "part"]


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def run_oracle(name: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute((SQL_DIR / f"{name}.sql").read_text()).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float, decimal.Decimal)):
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        v = pd.Timestamp(v)
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.astype(object).itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def compare(spark_df: pd.DataFrame, oracle_df: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both hold the same bag of rows (floats compared with ``rel``);
    otherwise a short description of the first difference."""
    if list(spark_df.columns) != list(oracle_df.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(oracle_df.columns)}"
    if len(spark_df) != len(oracle_df):
        return f"row counts differ: {len(spark_df)} vs {len(oracle_df)}"
    left = sorted(_rows(spark_df), key=_key)
    right = sorted(_rows(oracle_df), key=_key)
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return f"rows differ: {a} vs {b}"
    return None
