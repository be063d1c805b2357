"""Watch a landing folder and run the fact job once per new complete snapshot.

A file stream over the snapshots' markers, which are written last, tells each
micro-batch which snapshots have become complete; their data files are never read
by the stream. Each is run, oldest first, unless the audit table has a success record
for it. A snapshot that fails is audited and doesn't keep the others waiting;
``backfill`` runs it again. The stream's checkpoint records which markers were seen, so a
restarted watcher neither skips nor repeats a snapshot.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from factline.functions.text import path_name
from factline.plans.fact_job import finished_runs, run_fact_job
from factline.sources.snapshots import MARKER, is_complete

log = logging.getLogger(__name__)

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


ANY_AGE = "1000000d"
"""File age up to which markers count, so that snapshots copied in with old times do."""


def completed_snapshots(spark: SparkSession, base: str, max_files: int = 10_000) -> DataFrame:
    """Stream of the markers that appear under ``base`` (path only)."""
    return (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", ANY_AGE)
        .load(f"{base.rstrip('/')}/*/{MARKER}")
        .select("path")
    )


def process_completed(markers: DataFrame, base: str, output_root: str, audit_root: str, **options) -> None:
    """Run the fact job on the snapshots of ``markers`` that aren't done yet."""
    spark = markers.sparkSession
    snapshot = path_name("path", above=1)
    names = sorted(r[0] for r in markers.select(snapshot.alias("s")).distinct().collect() if not r[0].startswith(("_", ".")))
    done = finished_runs(spark, audit_root)
    for name in names:
        path = f"{base.rstrip('/')}/{name}"
        if name in done or not is_complete(spark, path):
            continue
        try:
            run_fact_job(spark, path, output_root, name, audit_root, **options)
        except Exception:
            log.exception("Snapshot %s failed", name)


def start_snapshot_watch(spark: SparkSession, base: str, output_root: str, audit_root: str,
                         checkpoint: str, trigger: dict | None = None, **options) -> StreamingQuery:
    return (
        completed_snapshots(spark, base)
        .writeStream.foreachBatch(
            lambda df, _: process_completed(df, base, output_root, audit_root, **options)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
