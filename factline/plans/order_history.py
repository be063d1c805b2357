"""The history of every order's state across landed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from factline.contracts import ORDER_HEADERS
from factline.plans.order_facts import order_stages
from factline.sinks.history import merge_snapshot, read_history
from factline.sources.csv import read_csv_text

ORDER_STATE = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_HEADERS.columns])


def merge_order_snapshot(spark: SparkSession, snapshot: str, root: str) -> None:
    """Merge the orders of a landed snapshot into the history under ``root``."""
    snapshot = snapshot.rstrip("/")
    headers = read_csv_text(spark, f"{snapshot}/{ORDER_HEADERS.file_name}")
    merge_snapshot(order_stages(headers).dedup, root, snapshot.rpartition("/")[2], "order_id")


def read_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Each order's states with the snapshots from and until which they held."""
    return read_history(spark, root, "order_id", ORDER_STATE)
