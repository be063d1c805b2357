"""Delivered orders per purchase hour over a stream of order headers.

Rows are cleaned one by one (critical NULLs dropped, status exactly
'delivered', purchase time parsed); rows whose purchase time is NULL are
dropped. A watermark on the purchase time sets the lateness limit: a row
older than the latest purchase time seen minus the limit is dropped, and
state for hours that can no longer change is released. Repeated headers of
one order within the limit count once. Each micro-batch writes the hours it
changed; the current counts are the latest row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from factline.contracts import ORDER_HEADERS
from factline.operators.cleaning import status_filter
from factline.operators.quality import drop_critical_nulls
from factline.functions import parse_iso_timestamp
from factline.streaming.changelog import BATCH_ID, compact, read_batches, write_batch

HOURLY_SCHEMA = T.StructType(
    [T.StructField("purchase_hour", T.TimestampType()), T.StructField("order_count", T.LongType())]
)


def hourly_delivered_orders(headers: DataFrame, lateness: str = "6 hours") -> DataFrame:
    rows = drop_critical_nulls(headers.select(*ORDER_HEADERS.columns), ORDER_HEADERS.critical)
    rows = status_filter(rows).withColumn(
        "order_purchase_timestamp", parse_iso_timestamp("order_purchase_timestamp")
    ).where(F.col("order_purchase_timestamp").isNotNull())
    once = rows.withWatermark("order_purchase_timestamp", lateness).dropDuplicatesWithinWatermark(["order_id"])
    return once.groupBy(F.window("order_purchase_timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("order_count")
    ).select(F.col("w.start").alias("purchase_hour"), "order_count")


def latest_per_hour(log: DataFrame) -> DataFrame:
    w = Window.partitionBy("purchase_hour").orderBy(F.col(BATCH_ID).desc())
    return log.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")


def start_hourly_orders(headers: DataFrame, sink_root: str, checkpoint: str,
                        lateness: str = "6 hours", trigger: dict | None = None,
                        compact_every: int | None = 20) -> StreamingQuery:
    def merge(df: DataFrame, batch_id: int) -> None:
        write_batch(df, sink_root, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(df.sparkSession, sink_root, HOURLY_SCHEMA, batch_id, latest_per_hour)

    return (
        hourly_delivered_orders(headers, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_hourly_orders(spark: SparkSession, sink_root: str) -> DataFrame:
    return latest_per_hour(read_batches(spark, sink_root, HOURLY_SCHEMA)).select(*HOURLY_SCHEMA.fieldNames())
