"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

SOURCES = [
    "arrival_records", "port_lookup", "country_lookup", "state_lookup", "mode_lookup", "visa_lookup",
    "airport_directory", "city_demographics", "city_temperatures",
]


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date() if (v.hour, v.minute, v.second) == (0, 0, 0) else v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    import datetime

    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if (v.hour, v.minute, v.second) == (0, 0, 0) else v
    return v


def _sort_key(r):
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else (x if x is not None else 0)) for x in r)


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in expected.columns], (cols, list(expected.columns))
    expected.columns = cols
    got = spark_df.toPandas()
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"{x} != {y}"
