"""Compare a Spark result with DuckDB expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return pd.DataFrame(rel.fetchall(), columns=cols)


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)),
                  key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _same(a, b) -> bool:
    """Equal, or floating-point numbers that differ by rounding alone."""
    return a == b or (isinstance(a, float) and isinstance(b, (int, float)) and math.isclose(a, b, rel_tol=1e-12))


def assert_same_rows(spark_df, base: str, sql: str) -> None:
    got = spark_df.toPandas()
    want = duckdb_frame(base, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert all(map(_same, a, b)), f"{a} != {b}"
