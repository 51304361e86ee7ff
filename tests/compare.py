"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import glob
import math
import os

import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, bytearray):
        return bytes(v)
    if type(v) is datetime.date:  # DuckDB's frames hold dates as timestamps
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) if not (isinstance(x, float) and math.isnan(x)) else None
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(spark_df, reference: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_frame(spark_df)
    assert list(got.columns) == list(reference.columns), (list(got.columns), list(reference.columns))
    if ordered:
        g = [tuple(_norm_value(x) for x in r) for r in got.itertuples(index=False, name=None)]
        e = [tuple(_norm_value(x) for x in r) for r in reference.itertuples(index=False, name=None)]
    else:
        g, e = rows_of(got), rows_of(reference)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
