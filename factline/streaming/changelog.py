"""Exactly-once micro-batch tables for ``foreachBatch`` sinks, with compaction.

Each micro-batch is written to its own folder ``<root>/batch_id=<n>`` with
overwrite, so a batch replayed after a restart (Spark re-runs the last
uncommitted batch with the same id and the same input) replaces its own
output instead of adding to it. Readers derive the current state from the
batches (merge on read).

Compaction keeps that read proportional to the state instead of the
history: ``compact`` writes the state through batch ``n`` to the hidden
folder ``<root>/_state/through=<n>`` (Spark's file listing skips names that
start with ``_``, so plain reads of ``<root>`` never see it), and
``read_batches`` then returns that state, tagged with batch id ``n``, plus
the batches after ``n`` only (partition pruning skips the older folders).
Nothing is deleted; a compaction replayed with the same ``n`` overwrites its
own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factline.sources.filesystem import FileSystem

BATCH_ID = "batch_id"
STATE_DIR = "_state"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_ID}={int(batch_id)}")


def _with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])


def latest_state(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Batch id of the newest complete compaction of ``root`` (older than
    batch ``before`` when given), if any."""
    fs = FileSystem(spark)
    base = f"{root.rstrip('/')}/{STATE_DIR}"
    done = [
        int(name.split("=", 1)[1])
        for name in fs.list_folders(base)
        if name.startswith("through=") and fs.exists(f"{base}/{name}/_SUCCESS")
    ]
    if before is not None:
        done = [n for n in done if n < before]
    return max(done) if done else None


def _log(spark: SparkSession, root: str, schema: T.StructType,
         state_before: int | None, changes_through: int | None) -> DataFrame:
    full = _with_batch_id(schema)
    fs = FileSystem(spark)
    if not fs.exists(root) or not fs.list_folders(root):
        return spark.createDataFrame([], full)
    changes = spark.read.schema(full).parquet(root)
    if changes_through is not None:
        changes = changes.where(F.col(BATCH_ID) <= changes_through)
    through = latest_state(spark, root, state_before)
    if through is None:
        return changes
    state = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{STATE_DIR}/through={through}")
    return state.withColumn(BATCH_ID, F.lit(through).cast("bigint")).unionByName(
        changes.where(F.col(BATCH_ID) > through)
    )


def read_batches(spark: SparkSession, root: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """The log with a ``batch_id`` column: the latest compacted state (if any)
    and the batches after it; empty if nothing was written.

    With ``before``, only what batches before it wrote: a micro-batch that is
    replayed after a restart then reads exactly what it read the first time,
    even if its own compaction was already written.
    """
    return _log(spark, root, schema, before, None if before is None else before - 1)


def compact(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    through: int,
    current: Callable[[DataFrame], DataFrame],
) -> None:
    """Write ``current`` of the log up to batch ``through`` as the new state.

    ``current`` maps log rows (with ``batch_id``) to state rows with the
    log's columns; it must give the same result when applied to its own
    output plus later batches (latest per key, least per key, sums). The
    input is an older state and the batches up to ``through``, never the
    folder being written.
    """
    log = _log(spark, root, schema, through, through)
    state = current(log).select(*schema.fieldNames())
    state.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{STATE_DIR}/through={int(through)}")
