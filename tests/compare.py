"""Compare a Spark result with the rows of a SQL statement, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(spark_df, con, sql: str) -> int:
    got = sorted(rows_of_spark(spark_df), key=_key)
    want = sorted(rows_of_sql(con, sql), key=_key)
    cols = list(spark_df.columns)
    want_cols = [d[0] for d in con.execute(sql).description]
    assert cols == want_cols, f"columns differ: {cols} vs {want_cols}"
    if got != want:
        gs, ws = set(got), set(want)
        missing = [r for r in want if r not in gs][:5]
        extra = [r for r in got if r not in ws][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
    return len(got)
