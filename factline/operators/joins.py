"""The two joins of the fact build, and a report of rows each join loses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MATCHED = "__matched"


def join_items_orders(items: DataFrame, orders: DataFrame, key: str = "order_id") -> DataFrame:
    """Inner equi-join of cleaned items with cleaned orders; unmatched items vanish.

    Orders are unique per key after the dedup, so the join never adds rows.
    The order side arrives hash-partitioned by the key from its dedup; Spark
    picks the strategy (a broadcast only under its size threshold, which
    adaptive execution re-checks with the real sizes at run time) and splits
    skewed partitions of a sort-merge join.
    """
    order_cols = [c for c in orders.columns if c != key]
    item_cols = [c for c in items.columns if c != key]
    joined = items.join(orders, key, "inner")
    first = [key, *[c for c in item_cols if c == "order_item_id"]]
    rest_items = [c for c in item_cols if c != "order_item_id"]
    return joined.select(*first, *order_cols, *rest_items)


def join_customers(left: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Inner equi-join with cleaned customers; NULL keys never match.

    The customer side is already hash-partitioned by ``customer_id`` by its
    dedup, so only the left side is shuffled.
    """
    customer_cols = [c for c in customers.columns if c != key]
    joined = left.join(customers, key, "inner")
    return joined.select(*left.columns, *customer_cols)


def join_loss(left: DataFrame, right: DataFrame, keys: Sequence[str], stage: str,
              right_unique: bool = False) -> DataFrame:
    """One row: ``left_rows``, ``matched_rows`` (left rows with at least one
    match on ``keys``), ``unmatched_rows``. NULL keys never match.

    Set ``right_unique`` when the right side has at most one row per key; the
    distinct that keeps the left join from adding rows is then skipped.
    """
    right_keys = right.select(*keys)
    if not right_unique:
        right_keys = right_keys.distinct()
    flags = right_keys.withColumn(_MATCHED, F.lit(True))
    joined = left.select(*keys).join(flags, list(keys), "left")
    return joined.agg(
        F.count(F.lit(1)).alias("left_rows"),
        F.count_if(F.col(_MATCHED).isNotNull()).alias("matched_rows"),
    ).select(
        F.lit(stage).alias("stage"),
        "left_rows",
        "matched_rows",
        (F.col("left_rows") - F.col("matched_rows")).alias("unmatched_rows"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
