"""Multiset comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, duck_rows, ordered=False):
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rows]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == \
               [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = normalise(got), normalise(want)
        assert len(g) == len(w), f"row counts differ: {len(g)} vs {len(w)}"
        for a, b in zip(g, w):
            assert a == b, f"first difference: {a} != {b}"
