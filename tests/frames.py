"""Order-free comparison of result frames from Spark, DuckDB and plain Python."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        # DuckDB hands dates to pandas as midnight timestamps.
        return ("ts", datetime.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False):
        out.append(tuple(_cell(v) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
