"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "entities",
    "series_catalog",
    "landing_manifest",
    "landing_files",
    "landed_observations",
    "typed_observations",
]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "date") and type(v).__name__ == "Timestamp":
        return v
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-9):
    """Compare as multisets of rows; doubles within a relative tolerance."""
    cols = spark_df.columns
    got = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    exp = sorted(rows_of(expected, cols), key=_key)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, e)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=float_tol, abs_tol=1e-12), (c, g, e)
            elif hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                assert str(a)[:26] == str(b)[:26] or pd.Timestamp(a) == pd.Timestamp(b), (c, g, e)
            else:
                assert a == b, (c, g, e)
