"""Helpers that compare Spark results with an embedded SQL engine's."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("fund_data", "company_data", "extract_manifest"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 2):020.2f}"))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_equal(spark_rows, sql_rows, ordered: bool = False) -> tuple[bool, str]:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in sql_rows]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row {i} differs:\n spark {a}\n sql   {b}"
    return True, ""


def compare_with_sql(df, sql: str, source_dir: str, ordered: bool = False) -> None:
    con = duck(source_dir)
    res = con.execute(sql)
    sql_cols = [d[0] for d in res.description]
    sql_rows = res.fetchall()
    assert df.columns == sql_cols, f"columns differ: {df.columns} vs {sql_cols}"
    ok, msg = rows_equal(df.collect(), sql_rows, ordered)
    assert ok, msg
