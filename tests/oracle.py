"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

import datetime as dt
import decimal
import os

import duckdb
import numpy as np

TABLES = ("crew_status", "status_code", "pilot_category", "bid_period", "trip", "trip_duty", "trip_leg",
          "employee", "monthly_quota", "seniority", "sc_request", "open_shift", "lineitem", "orders")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, np.generic):
        return norm(v.item())
    return v


def rows_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=rows_key)


def duck_rows(con, sql):
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=rows_key)
    return columns, rows


def assert_same(df, con, sql):
    columns, expected = duck_rows(con, sql)
    assert sorted(df.columns) == sorted(columns), (df.columns, columns)
    got = spark_rows(df, columns)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
