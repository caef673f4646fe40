"""Helpers shared by the tests: frames from rows and comparison with DuckDB."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("corpus_lines", "stop_lists", "documents", "pages", "conversations")


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _value(v, kind: str):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if kind == "date":
        return pd.Timestamp(v).date().isoformat()
    if kind == "timestamp":
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if kind in ("bigint", "int", "smallint", "tinyint"):
        return int(v)
    if kind == "double":
        return float(v)
    if kind == "boolean":
        return bool(v)
    return str(v) if not isinstance(v, (datetime.date,)) else v.isoformat()


def rows_of(df: DataFrame) -> list[tuple]:
    kinds = [f.dataType.simpleString() for f in df.schema.fields]
    return [tuple(_value(v, k) for v, k in zip(r, kinds)) for r in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, kinds: list[str]) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    data = result.fetchall()
    return names, [tuple(_value(v, k) for v, k in zip(r, kinds)) for r in data]


def _key(row: tuple):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The frame holds exactly the rows of the SQL result, in any order."""
    kinds = [f.dataType.simpleString() for f in df.schema.fields]
    names, expected = sql_rows(con, sql, kinds)
    assert df.columns == names
    got = rows_of(df)
    assert len(got) == len(expected)
    assert sorted(got, key=_key) == sorted(expected, key=_key)
