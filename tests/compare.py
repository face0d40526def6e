"""Comparing a Spark result with an expected result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r.get(c)) for c in columns) for r in records]


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return rows_of([r.asDict(recursive=True) for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for rec in rel.fetchall():
        out.append(dict(zip(names, rec)))
    return rows_of(out, columns)


def _key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, round(float(v), 6), "")
        return (2, 0.0, repr(v))

    return tuple(one(v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], key_len: int | None = None, rel: float = 1e-9) -> None:
    """Rows must match as multisets; floats compare with a relative tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if key_len:
        gk = sorted(got, key=lambda r: _key(r[:key_len]))
        wk = sorted(want, key=lambda r: _key(r[:key_len]))
    else:
        gk = sorted(got, key=_key)
        wk = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(gk, wk) if not all(_close(a, b, rel) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: got {bad[0][0]!r} want {bad[0][1]!r}"
