"""Run reference SQL in DuckDB and compare result sets with Spark's, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "users", "apartments", "ownerships", "utilities", "bills", "queue_messages", "deliveries", "bill_uploads", "logins",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return ("dec", format(value.normalize(), "f") if value == value.to_integral() else format(value.normalize(), "f"))
    if isinstance(value, float):
        return ("num", round(value, 9))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_result, duck_result, context: str = "") -> None:
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"{context}: columns {s_cols} != {d_cols}"
    left = Counter(tuple(normalize(v) for v in row) for row in s_rows)
    right = Counter(tuple(normalize(v) for v in row) for row in d_rows)
    only_spark = list((left - right).elements())[:5]
    only_duck = list((right - left).elements())[:5]
    assert left == right, (
        f"{context}: {sum(left.values())} Spark rows vs {sum(right.values())} DuckDB rows; "
        f"only in Spark {only_spark}; only in DuckDB {only_duck}"
    )
