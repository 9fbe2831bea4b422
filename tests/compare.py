"""Comparison of a Spark result with an expected pandas frame.

Values are normalised first: dates and timestamps become naive UTC
``Timestamp`` values, nullable booleans and integers become plain objects,
structs become tuples of their values in field order, and floats are compared
with a relative tolerance. Rows are matched as a multiset
after sorting on every column.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v)
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if hasattr(v, "asDict"):
        return _norm_value(v.asDict())
    if isinstance(v, (str, bytes, bool, int)):
        return v
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if isinstance(v, dict):
        return tuple(_norm_value(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    return v


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff_frames(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ignore: tuple = ()) -> list[str]:
    """Differences between two frames with the same columns, as messages."""
    cols = [c for c in expected.columns if c not in ignore]
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} != {list(expected.columns)}")
        cols = [c for c in cols if c in got.columns]
    g, e = normalise(got[cols]), normalise(expected[cols])
    if len(g) != len(e):
        problems.append(f"row counts differ: {len(g)} != {len(e)}")
    for i, (a, b) in enumerate(zip(g, e)):
        if not _close(a, b, rel):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) > 10:
                break
    return problems
