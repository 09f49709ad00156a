"""Compare a Spark result with DuckDB SQL over the same snapshot tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import duckdb

from partner_ledger.sources.tables import TABLE_NAMES


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, Decimal):
        return format(value.normalize(), "f")
    if isinstance(value, float):
        return repr(round(value, 6))
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return json.dumps([normalise(v) for v in value])
    if isinstance(value, dict):
        return json.dumps({k: normalise(v) for k, v in sorted(value.items())})
    if hasattr(value, "asDict"):
        return normalise(value.asDict(recursive=False))
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def assert_same(df, base: str, sql: str):
    con = duck(base)
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    cols = df.columns
    names = [d[0] for d in con.execute(sql).description]
    assert cols == names, f"columns differ: {cols} vs {names}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n duck  {w}"
