"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from stagedoor import schemas
from stagedoor.sources.tables import table_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(frame) -> list[tuple]:
    return rows_of(frame.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return rows_of(con.sql(sql).fetchall())


def difference(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """A short description of how two sorted row lists differ, or '' if they are equal."""
    if left == right:
        return ""
    only_left = [r for r in left if r not in right][:limit]
    only_right = [r for r in right if r not in left][:limit]
    return f"{len(left)} vs {len(right)} rows; only spark: {only_left}; only sql: {only_right}"
