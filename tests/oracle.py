"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("n", round(v, 6))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("x", bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def normalise(rows, columns=None):
    out = []
    for r in rows:
        values = [r[c] for c in columns] if columns is not None else list(r)
        out.append(tuple(_norm(v) for v in values))
    return sorted(out, key=repr)


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same(df, tables_dir: str, sql: str, columns=None):
    """Assert the Spark frame ``df`` and the DuckDB ``sql`` return the same multiset of rows."""
    columns = columns or df.columns
    got = normalise(df.select(*columns).collect())
    want = normalise(sql_rows(tables_dir, sql))
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs duckdb {len(want)}\nonly in duckdb: {missing}\nonly in spark: {extra}"
        )
