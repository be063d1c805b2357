"""Analytics over the fact table: revenue groupings, top-k, previews and sketches.

Aggregations are declared with built-in functions so Spark plans them as a
partial aggregate on each partition followed by a final one after the
shuffle; a hot group (one city holds a large share of rows) therefore never
lands whole in one task. Money sums are exact (``money_sum``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factline.functions import money_sum


def revenue_by(df: DataFrame, group: str | Sequence[str], value: str = "total_value",
               count_name: str = "order_count", revenue_name: str = "total_revenue") -> DataFrame:
    """Per group: row count and exact rounded sum of ``value``; NULL is a group of its own."""
    groups = [group] if isinstance(group, str) else list(group)
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias(count_name), money_sum(value).alias(revenue_name)
    )


def top_by(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order``; Spark plans it as a per-partition top-k."""
    return df.orderBy(*order).limit(k)


def top_cities(facts: DataFrame, k: int = 10, city: str = "customer_city") -> DataFrame:
    """The ``k`` cities with the highest revenue; ties by city ascending, NULL first."""
    grouped = revenue_by(facts, city)
    return top_by(grouped, [F.col("total_revenue").desc(), F.col(city).asc_nulls_first()], k)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(column).distinct()


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows; reads only as many partitions as it needs."""
    return df.limit(n)


def utc_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its hour (an instant, so no zone is involved)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hours = F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))
    return F.timestamp_seconds(hours * 3600)


def monthly_revenue(facts: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Per UTC purchase month: item rows, distinct orders and exact revenue."""
    return facts.withColumn("month", utc_month(ts)).groupBy("month").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("total_value").alias("total_revenue"),
    )


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct non-NULL values.

    The sketch is built per partition and merged, so memory per task is
    fixed whatever the data size.
    """
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(name))


def approx_distinct_by(df: DataFrame, group: str, column: str, name: str, lg_config_k: int = 12) -> DataFrame:
    """Per group: sketch estimate of the distinct values of ``column``.

    Uses Spark's DataSketches HLL sketch: a small group is kept as a list of
    hash coupons, so its estimate is practically exact, and a large one in
    ``2**lg_config_k`` registers (relative error about ``1.04 / 2**(k/2)``,
    1.6% for k = 12). Sketches are built per partition and merged after the
    shuffle, so a hot group costs one small sketch per partition.
    """
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)).cast("bigint").alias(name)
    )


def approx_quantiles(df: DataFrame, column: str, quantiles: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per quantile ``q`` with an approximate ``value`` (rank error <= 1/accuracy).

    Uses Spark's mergeable quantile summaries; values come out non-decreasing in q.
    """
    qs = list(quantiles)
    est = df.agg(F.percentile_approx(column, qs, accuracy).alias("values"))
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    return est.select(F.posexplode("values").alias("i", "value")).select(
        F.element_at(q_array, F.col("i") + 1).alias("q"), F.col("value").cast("double").alias("value")
    )
