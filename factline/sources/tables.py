"""Read the raw tables of the order job from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factline.contracts import ORDER_CONTRACTS, TableContract


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame (filters and projections push down)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_order_tables(
    spark: SparkSession, folder: str, contracts: Sequence[TableContract] = ORDER_CONTRACTS
) -> dict[str, DataFrame]:
    """The three raw tables of the order job, keyed by contract name."""
    return {c.name: read_table(spark, folder, c.name) for c in contracts}
