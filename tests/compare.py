"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(sorted(tuple(x) if isinstance(x, (list, tuple)) else x for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x))
                 for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_sort_key)


def assert_same_rows(spark_df, duck_rel, rel: float = 1e-9):
    """Equal multisets of rows; doubles within ``rel``, NaN equal to NaN.

    ``duck_rel`` is a DuckDB relation; its rows are fetched as Python values
    so SQL NULL and NaN stay distinct.
    """
    columns = list(spark_df.columns)
    duck_cols = list(duck_rel.columns)
    assert duck_cols == columns, (duck_cols, columns)
    left = rows_of([r.asDict() for r in spark_df.collect()], columns)
    right = rows_of([dict(zip(duck_cols, r)) for r in duck_rel.fetchall()], columns)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)
