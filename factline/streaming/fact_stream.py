"""Keep the fact table and revenue per city current as item files stream in.

Items arrive as a stream; order headers and customers are tables, cleaned
as the fact build cleans them, once per stream start. Each micro-batch is cut
down to its least raw item row per key (see ``upserts``), joined with the
orders and appended to the fact log. The current fact of a key is its least
raw item row over the whole log with the latest order columns; a key whose
survivor is invalid or has no delivered order and customer has none.
Revenue per city is the sum of the changes in the revenue log: each
micro-batch adds the change in row count and revenue per city, against the
previous facts of the keys it touched.

Money deltas stay exact and invertible: finite amounts are summed as
decimals and infinities are counted, so removing a replaced fact subtracts
exactly what adding it added.

Both logs are written one folder per batch id with overwrite, so a batch
replayed after a restart neither loses nor repeats its changes.

Scaling note: the stream keeps no state of its own, so the number of keys is
bound by the logs' storage, not by the executors' memory. Only the revenue
log needs earlier facts: it costs one pass over the fact log per micro-batch.
The log is compacted every few batches (see ``changelog.compact``), so that
pass stays proportional to the current table rather than to the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from factline.functions.numeric import EXACT_MONEY_LIMIT
from factline.contracts import FACT_COLUMNS, FACT_SCHEMA, ORDER_ITEMS
from factline.functions import is_valid_number, parse_double, total_value
from factline.operators.quality import drop_critical_nulls
from factline.streaming.changelog import BATCH_ID, compact, read_batches, write_batch
from factline.streaming.upserts import least_per_key, least_struct

KEY = ("order_id", "order_item_id")

ORDER_COLUMNS = ("customer_id", "customer_city", "customer_state", "order_status", "order_purchase_timestamp")

FACT_LOG_SCHEMA = T.StructType(
    [*[T.StructField(c, ORDER_ITEMS.type_of(c)) for c in ORDER_ITEMS.columns], *[FACT_SCHEMA[c] for c in ORDER_COLUMNS]]
)

REVENUE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("customer_city", T.StringType()),
        T.StructField("row_delta", T.LongType()),
        T.StructField("finite_delta", T.DecimalType(38, 2)),
        T.StructField("large_delta", T.DoubleType()),
        T.StructField("pos_inf_delta", T.LongType()),
        T.StructField("neg_inf_delta", T.LongType()),
        T.StructField("nan_delta", T.LongType()),
    ]
)


def order_dimensions(orders_clean: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Delivered orders with their customer's city and state (one row per order)."""
    return orders_clean.join(customers_clean, "customer_id", "inner").select(
        "order_id", "customer_id", "customer_city", "customer_state", "order_status",
        "order_purchase_timestamp",
    )


def survivors(log: DataFrame, *version: str) -> DataFrame:
    """Per key of a fact log, its least raw item row and its latest order columns.

    ``version`` may name columns that tell several versions of the log apart.
    """
    latest = log.groupBy(*KEY, *version).agg(
        F.min(least_struct(ORDER_ITEMS.tie_break, ORDER_ITEMS.tie_break)).alias("__item"),
        F.max_by(F.struct(*ORDER_COLUMNS), BATCH_ID).alias("__order"),
    )
    return latest.select(
        *KEY, *version, *[F.col(f"__item.{c}").alias(c) for c in ORDER_ITEMS.tie_break],
        *[F.col(f"__order.{c}").alias(c) for c in ORDER_COLUMNS],
    )


def facts_of(survivors: DataFrame) -> DataFrame:
    """The facts of those survivors that have valid numbers and a delivered order with a customer."""
    parsed = survivors.where(F.col("customer_id").isNotNull()).withColumns(
        {"price": parse_double("price"), "freight_value": parse_double("freight_value")}
    )
    valid = parsed.where(is_valid_number("price") & is_valid_number("freight_value"))
    return valid.withColumn("total_value", total_value("price", "freight_value"))


def revenue_parts(df: DataFrame) -> DataFrame:
    """Per fact row, its contribution with the row's ``sign``: one row, and its money split into
    a decimal part, a part too large for decimals and counts of +Infinity, -Infinity and NaN."""
    v = F.col("total_value")
    small = F.abs(v) < EXACT_MONEY_LIMIT
    large = ~small & (F.abs(v) < F.lit(float("inf")))
    s = F.col("sign")
    return df.select(
        "customer_city",
        s.cast("bigint").alias("row_delta"),
        (F.when(small, v).otherwise(F.lit(0.0)).cast("decimal(38,2)") * s).cast("decimal(38,2)").alias("finite_delta"),
        (F.when(large, v).otherwise(F.lit(0.0)) * s).alias("large_delta"),
        (F.when(v == F.lit(float("inf")), s).otherwise(0)).cast("bigint").alias("pos_inf_delta"),
        (F.when(v == F.lit(float("-inf")), s).otherwise(0)).cast("bigint").alias("neg_inf_delta"),
        (F.when(F.isnan(v), s).otherwise(0)).cast("bigint").alias("nan_delta"),
    )


def sum_per_city(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("customer_city").agg(
        *[F.sum(c).cast(REVENUE_LOG_SCHEMA[c].dataType).alias(c)
          for c in REVENUE_LOG_SCHEMA.fieldNames() if c != "customer_city"]
    )


def compact_revenue(log: DataFrame) -> DataFrame:
    """State of a revenue log: one summed row per city, empty cities dropped."""
    return sum_per_city(log).where(F.col("row_delta") != 0)


def revenue_changes(spark: SparkSession, fact_root: str, batch_id: int) -> DataFrame:
    """Changes per city that batch ``batch_id`` of the fact log makes to the facts before it.

    For the keys that the batch touches, the facts before it count -1 and those after it +1.
    """
    batch = spark.read.schema(FACT_LOG_SCHEMA).parquet(f"{fact_root.rstrip('/')}/{BATCH_ID}={int(batch_id)}")
    touched = batch.select(*[F.col(c).alias(f"__{c}") for c in KEY])
    same_key = (F.col("order_id") == F.col("__order_id")) & F.col("order_item_id").eqNullSafe(F.col("__order_item_id"))
    earlier = read_batches(spark, fact_root, FACT_LOG_SCHEMA, before=batch_id).join(touched, same_key, "left_semi")
    versions = earlier.withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1)))).unionByName(
        batch.withColumns({BATCH_ID: F.lit(batch_id).cast("bigint"), "sign": F.lit(1)})
    )
    return sum_per_city(revenue_parts(facts_of(survivors(versions, "sign"))))


def process_batch(
    items: DataFrame,
    batch_id: int,
    dims: DataFrame,
    fact_root: str,
    revenue_root: str | None,
    compact_every: int | None = None,
) -> None:
    """Apply one micro-batch of raw items to the fact and revenue logs."""
    spark = items.sparkSession
    least = least_per_key(items, KEY, ORDER_ITEMS.tie_break, ORDER_ITEMS.tie_break)
    write_batch(least.join(dims, "order_id", "left").select(*FACT_LOG_SCHEMA.fieldNames()), fact_root, batch_id)
    if revenue_root is not None:
        write_batch(revenue_changes(spark, fact_root, batch_id), revenue_root, batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(spark, fact_root, FACT_LOG_SCHEMA, batch_id, survivors)
        if revenue_root is not None:
            compact(spark, revenue_root, REVENUE_LOG_SCHEMA, batch_id, compact_revenue)


def start_fact_stream(
    items: DataFrame,
    orders_clean: DataFrame,
    customers_clean: DataFrame,
    fact_root: str,
    checkpoint: str,
    revenue_root: str | None = None,
    trigger: dict | None = None,
    compact_every: int | None = 20,
) -> StreamingQuery:
    """Start the stream; ``revenue_root`` also keeps revenue per city.

    Every ``compact_every`` batches the logs are compacted (see
    ``changelog.compact``), so lookups and reads cost the current table, not
    the whole history.

    The delivered orders with their customers are cleaned once, hash
    partitioned and sorted by ``order_id``, and persisted for all
    micro-batches (lost blocks are recomputed from the tables): each batch
    then shuffles only its own rows to meet them, and the join does not sort
    or move the dimension rows again. Restart the stream to pick up changed
    orders or customers.
    """
    dims = (
        order_dimensions(orders_clean, customers_clean)
        .repartition("order_id")
        .sortWithinPartitions("order_id")
        .persist()
    )
    rows = drop_critical_nulls(items.select(*ORDER_ITEMS.columns), ORDER_ITEMS.critical)
    return (
        rows.writeStream.foreachBatch(lambda df, batch_id: process_batch(
            df, batch_id, dims, fact_root, revenue_root, compact_every))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_current_facts(spark: SparkSession, fact_root: str) -> DataFrame:
    """The fact table now, one row per key that has a fact."""
    return facts_of(survivors(read_batches(spark, fact_root, FACT_LOG_SCHEMA))).select(*FACT_COLUMNS)


def read_revenue_by_city(spark: SparkSession, revenue_root: str) -> DataFrame:
    """Running revenue per city: the sum of all logged changes."""
    log = read_batches(spark, revenue_root, REVENUE_LOG_SCHEMA)
    s = log.groupBy("customer_city").agg(
        F.sum("row_delta").alias("order_count"),
        F.sum("finite_delta").alias("finite"),
        F.sum("large_delta").alias("large"),
        F.sum("pos_inf_delta").alias("pos"),
        F.sum("neg_inf_delta").alias("neg"),
        F.sum("nan_delta").alias("nan"),
    )
    revenue = (
        F.when((F.col("nan") > 0) | ((F.col("pos") > 0) & (F.col("neg") > 0)), F.lit(float("nan")))
        .when(F.col("pos") > 0, F.lit(float("inf")))
        .when(F.col("neg") > 0, F.lit(float("-inf")))
        .otherwise(F.round(F.col("finite").cast("double"), 2) + F.col("large"))
    )
    return s.where(F.col("order_count") > 0).select(
        "customer_city", F.col("order_count").cast("bigint").alias("order_count"),
        revenue.alias("total_revenue"),
    )
