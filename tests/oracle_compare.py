"""Compare a Spark result with the same report restated in DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

INPUT_TABLES = ["order_lines", "shoppers", "coupon_offers", "ad_spend_daily", "gst_rates"]


def duckdb_rows(input_dir: str, sql: str) -> tuple[list, list]:
    """Run ``sql`` with the five inputs of ``input_dir`` registered as views; return column names and rows."""
    con = duckdb.connect()
    for table in INPUT_TABLES:
        path = os.path.join(input_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, (Decimal, float, int)) and not isinstance(value, bool):
        return float(value)
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()
    return value


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, "") if v is None else (1, round(v, 2)) if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tolerance + 1e-9 * max(abs(a), abs(b))
    return a == b


def diff_rows(spark_rows, sql_rows, tolerance: float = 1e-6, ordered: bool = False, limit: int = 3) -> str:
    """Empty when both results hold the same rows, numbers agreeing within ``tolerance``.

    With ``ordered`` the row order must agree too; otherwise rows are matched after sorting.
    """
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in sql_rows]
    if len(left) != len(right):
        return f"row counts differ: Spark {len(left)}, SQL {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    bad = [(a, b) for a, b in zip(left, right) if len(a) != len(b) or not all(_close(x, y, tolerance) for x, y in zip(a, b))]
    if not bad:
        return ""
    return f"{len(bad)} rows differ, e.g. " + "; ".join(f"Spark {a} vs SQL {b}" for a, b in bad[:limit])
