"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["fetch_runs", "catalog_snapshot", "landed_pages", "series_metadata",
          "series_values", "update_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)


def assert_matches_sql(df, con, sql: str) -> None:
    names, expected = rows_of_sql(con, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected
