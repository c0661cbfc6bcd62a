"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb


# DuckDB result type -> Spark type name of the same values.
SPARK_TYPE = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
    "VARCHAR[]": "array<string>",
}


def duck_result(folder: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return cols, types, cur.fetchall()


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cols, _, rows = duck_result(folder, sql)
    return cols, rows


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, types, expected = duck_result(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    wanted = [SPARK_TYPE.get(t, t) for t in types]
    assert [t for _, t in df.dtypes] == wanted, (df.dtypes, types)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalized(got), normalized(expected)
        assert len(g) == len(e), (len(g), len(e))
        diff = [(a, b) for a, b in zip(g, e) if a != b][:5]
        assert g == e, diff
