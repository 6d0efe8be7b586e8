"""Comparing a Spark result with a DuckDB result as multisets of rows."""

import math
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool) or v is None or isinstance(v, (str, date)):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(spark_df, con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = sorted((tuple(norm(v) for v in r) for r in cur.fetchall()), key=key)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = sorted((tuple(norm(v) for v in r) for r in spark_df.collect()), key=key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
