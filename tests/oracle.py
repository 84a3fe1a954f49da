"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("accounts", "subscriptions", "feature_usage", "churn_events", "support_tickets",
          "query_log", "calendar")


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(map(_cell, v))
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _cell(v.item())
    return v


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _order(row: tuple) -> tuple:
    """Other cells before numbers, so that rows pair up whatever type or last digits their numbers have."""
    return tuple((v is None, "" if _is_number(v) else str(v)) for v in row), tuple(v for v in row if _is_number(v))


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)), key=_order)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, sf_dir: str, sql: str) -> None:
    got = spark_df.toPandas()
    exp = duck(sf_dir, sql)
    assert list(got.columns) == list(exp.columns)
    g, e = rows(got), rows(exp)
    assert len(g) == len(e), f"{len(g)} rows from Spark, {len(e)} from SQL"
    diff = [(a, b) for a, b in zip(g, e) if not all(map(_same, a, b))]
    assert not diff, f"first differences: {diff[:5]}"
