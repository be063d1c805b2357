"""Keyed upserts from a stream: keep, per key, the least row seen so far.

Each micro-batch is cut down to its least row per key (``min`` of a struct
that orders by the tie-break columns, NULLs last, then the payload) and
appended to a per-batch table (``changelog``); the current table is the least
row per key over that log. The stream itself keeps no state: keys live in the
table's files, not in the executors' memory, and a micro-batch costs what its
own rows cost. The result is independent of arrival order and batch size, and
a restart resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from factline.contracts import CUSTOMERS, ORDER_HEADERS, TableContract
from factline.operators.dedup import dedup_by_key
from factline.operators.quality import drop_critical_nulls
from factline.streaming.changelog import compact, read_batches, write_batch

_LEAST = "__least"


def least_struct(tie_break: Sequence[str], payload: Sequence[str]) -> Column:
    """A struct whose ordering is the tie-break, NULLs last, then the payload."""
    parts = []
    for i, c in enumerate(tie_break):
        parts += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    parts += [F.col(c).alias(c) for c in payload]
    return F.struct(*parts)


def least_per_key(df: DataFrame, key: Sequence[str], tie_break: Sequence[str],
                  payload: Sequence[str]) -> DataFrame:
    """Per key, the least row (works on streams and on tables)."""
    agg = df.groupBy(*key).agg(F.min(least_struct(tie_break, payload)).alias(_LEAST))
    return agg.select(*key, *[F.col(f"{_LEAST}.{c}").alias(c) for c in payload])


def start_upsert(
    stream: DataFrame,
    contract: TableContract,
    sink_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    compact_every: int | None = 20,
) -> StreamingQuery:
    """Merge a stream of raw rows into ``sink_root``, keyed by the contract key.

    Rows with a NULL critical column are dropped first. ``trigger`` is passed
    to ``DataStreamWriter.trigger`` (default: process what is available).
    Every ``compact_every`` batches the log is compacted to one row per key.
    """
    rows = drop_critical_nulls(stream.select(*contract.columns), contract.critical)
    payload = [c for c in contract.columns if c not in contract.key]

    def merge(df: DataFrame, batch_id: int) -> None:
        write_batch(least_per_key(df, contract.key, contract.tie_break, payload), sink_root, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(df.sparkSession, sink_root, df.schema, batch_id,
                    lambda log: dedup_by_key(log, contract.key, contract.tie_break))

    writer = (
        rows.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_upserted(spark: SparkSession, sink_root: str, contract: TableContract,
                  schema: T.StructType) -> DataFrame:
    """The current table: the least row per key over every logged batch."""
    log = read_batches(spark, sink_root, schema)
    return dedup_by_key(log, contract.key, contract.tie_break).select(*contract.columns)


def start_order_state_upsert(stream: DataFrame, sink_root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Current state of order headers keyed by ``order_id``."""
    return start_upsert(stream, ORDER_HEADERS, sink_root, checkpoint, **kw)


def start_customer_upsert(stream: DataFrame, sink_root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Current customers keyed by ``customer_id`` (NULL ids one row)."""
    return start_upsert(stream, CUSTOMERS, sink_root, checkpoint, **kw)


def text_schema(columns: Sequence[str], contract: TableContract) -> T.StructType:
    return T.StructType([T.StructField(c, contract.type_of(c)) for c in columns])
