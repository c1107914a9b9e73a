"""Comparison of Spark results with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_query(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    # Only Arrow keeps decimals exact.
    exact = any(str(column[1]).startswith("DECIMAL") for column in result.description)
    return result.to_arrow_table().to_pandas() if exact else result.df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, np.datetime64):
        return None if np.isnat(v) else pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (decimal.Decimal,)):
        return format(v.normalize(), "f")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=repr)


def _as_dates(rows: list[tuple], positions: list[int]) -> list[tuple]:
    if not positions:
        return rows
    out = []
    for r in rows:
        r = list(r)
        for i in positions:
            r[i] = None if r[i] is None else str(r[i])[:10]
        out.append(tuple(r))
    return sorted(out, key=repr)


def assert_matches(spark_df, sql: str, folder: str) -> int:
    """Assert the Spark result equals the DuckDB result as a bag of rows, by column name."""
    expected = duck_query(sql, folder)
    cols, got = spark_rows(spark_df)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    dates = [i for i, f in enumerate(spark_df.schema.fields) if f.dataType.simpleString() == "date"]
    got = _as_dates(got, dates)
    want = _as_dates(rows_of(expected[cols]), dates)
    if got != want:
        missing = [r for r in want if r not in set(got)][:3]
        extra = [r for r in got if r not in set(want)][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
    return len(got)
