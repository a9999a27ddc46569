"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import json
import math

import duckdb
import pandas as pd

TABLES = ["agent_events", "late_agent_events", "model_prices", "price_changes", "scope_requests"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm_json(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
    except (TypeError, ValueError):
        return ("<text>", v)


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (datetime.datetime, datetime.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    return v


def rows(df: pd.DataFrame, json_cols=()) -> list[tuple]:
    out = []
    cols = list(df.columns)
    for rec in df.astype(object).where(pd.notna(df), None).itertuples(index=False, name=None):
        row = []
        for c, v in zip(cols, rec):
            row.append(_norm_json(v) if c in json_cols else _norm_value(v))
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, json_cols=(), ordered=False, rel=1e-9):
    got_pd = spark_df.toPandas()
    assert list(got_pd.columns) == list(expected.columns), (list(got_pd.columns), list(expected.columns))
    got, exp = rows(got_pd, json_cols), rows(expected, json_cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        for c, a, b in zip(got_pd.columns, g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-12), (i, c, a, b)
            else:
                assert a == b, (i, c, a, b, g, e)
