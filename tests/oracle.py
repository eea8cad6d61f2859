"""Run a job's SQL with DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__ if x is not None else ""), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, sql: str, base_dir: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(sql, base_dir)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        got_n = [tuple(_norm(v) for v in r) for r in got]
        exp_n = [tuple(_norm(v) for v in r) for r in expected]
    else:
        got_n, exp_n = normalized(got), normalized(expected)
    if got_n != exp_n:
        missing = [r for r in exp_n if r not in got_n][:5]
        extra = [r for r in got_n if r not in exp_n][:5]
        raise AssertionError(
            f"{len(got_n)} rows against {len(exp_n)} expected; "
            f"missing {missing}; unexpected {extra}")
