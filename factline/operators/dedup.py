"""Key deduplication with a deterministic survivor, and duplicate profiles.

The survivor of a key is the least row by the tie-break columns, compared as
raw values (text by code point), NULLs last. NULL key parts are equal to each
other, so all rows with a NULL key form one group. The dedup is a ranked
window (``row_number() == 1``); Catalyst plans it with a per-partition group
limit, so a hot key is cut down to one row per input partition before it
reaches the final sort and no task ever holds a whole hot group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factline.contracts import TableContract

_RANK = "__dedup_rank"


def dedup_by_key(
    df: DataFrame,
    key: Sequence[str],
    tie_break: Sequence[str],
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``key``: the least by ``tie_break``, NULLs last.

    ``partition_by`` (a subset of ``key``) hash-partitions the input first, so
    a later join on those columns reuses the partitioning instead of
    shuffling the deduplicated rows again.
    """
    if partition_by:
        df = df.repartition(*partition_by)
    order = [F.col(c).asc_nulls_last() for c in tie_break] or [F.lit(1)]
    window = Window.partitionBy(*key).orderBy(*order)
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )


def dedup_table(df: DataFrame, contract: TableContract, partition_by: Sequence[str] | None = None) -> DataFrame:
    """``dedup_by_key`` with the contract's key and tie-break."""
    return dedup_by_key(df, contract.key, contract.tie_break, partition_by)


def duplicate_rows(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """One row: ``duplicate_rows`` = rows minus distinct keys (NULLs equal).

    Counted as a sum over per-key counts, which Spark aggregates partially
    on each partition before the shuffle.
    """
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")
    ).select(F.lit(table_name).alias("table_name"), "duplicate_rows")


def conflicting_keys(
    df: DataFrame, key: Sequence[str], compared: Sequence[str], table_name: str
) -> DataFrame:
    """One row: keys seen more than once, and keys with more than one distinct
    combination of the compared columns (NULLs equal to each other).

    A key has more than one combination if its least and greatest differ, so
    one grouping by key, with one shuffle, answers both.
    """
    values = F.struct(*compared)
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"), F.min(values).alias("least"), F.max(values).alias("greatest")
    )
    return per_key.agg(
        F.count_if(F.col("rows") > 1).alias("duplicate_keys"),
        F.count_if(~F.col("least").eqNullSafe(F.col("greatest"))).alias("conflicting_keys"),
    ).select(F.lit(table_name).alias("table_name"), "duplicate_keys", "conflicting_keys")


def union_reports(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_report(tables: Mapping[str, DataFrame], contracts: Sequence[TableContract]) -> DataFrame:
    """``duplicate_rows`` per table, each by its contract key."""
    return union_reports([duplicate_rows(tables[c.name], c.key, c.name) for c in contracts])


def conflict_report(tables: Mapping[str, DataFrame], contracts: Sequence[TableContract]) -> DataFrame:
    """``duplicate_keys`` and ``conflicting_keys`` per table, comparing the tie-break columns."""
    return union_reports(
        [conflicting_keys(tables[c.name], c.key, c.tie_break, c.name) for c in contracts]
    )
