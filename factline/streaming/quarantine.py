"""Split a stream of raw items into accepted rows and a quarantine with reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from factline.functions import is_valid_number, parse_double
from factline.streaming.changelog import read_batches, write_batch

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("price", T.StringType()),
        T.StructField("freight_value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def quarantine_reason(price: str = "price", freight: str = "freight_value") -> Column:
    """``critical_null`` (no order_id or price), else ``invalid_numeric``
    (price or freight not a number after the cast), else NULL (accepted)."""
    critical = F.col("order_id").isNull() | F.col(price).isNull()
    valid = is_valid_number(parse_double(price)) & is_valid_number(parse_double(freight))
    return F.when(critical, F.lit("critical_null")).when(~valid, F.lit("invalid_numeric"))


def split_batch(df: DataFrame, accepted_root: str, quarantine_root: str, batch_id: int) -> None:
    """Write one micro-batch's accepted and quarantined rows to their own tables."""
    tagged = df.withColumn("reason", quarantine_reason()).persist()
    try:
        accepted = tagged.where(F.col("reason").isNull()).drop("reason").withColumns(
            {"price": parse_double("price"), "freight_value": parse_double("freight_value")}
        )
        write_batch(accepted, accepted_root, batch_id)
        write_batch(tagged.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames()),
                    quarantine_root, batch_id)
    finally:
        tagged.unpersist()


def start_item_quarantine(stream: DataFrame, accepted_root: str, quarantine_root: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: split_batch(df, accepted_root, quarantine_root, batch_id)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    return read_batches(spark, quarantine_root, QUARANTINE_SCHEMA).drop("batch_id")
