"""The folder of test tables, and comparison of query results with SQL run by DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime

import duckdb
import pytest


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; must be set in the environment."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    for name in ("customers", "order_headers", "order_items", "run_events"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return Counter(tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall())


def assert_same_rows(df, folder: str, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_sql(folder, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
