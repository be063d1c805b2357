"""A table's history over successive snapshots, stored as the changes that each one brought.

``<root>/snapshot=<name>/`` holds one row per key whose state is new or different in that
snapshot, and one with ``present`` false per key that it lacks. A merge writes only its own
folder, from the folders before it, so merging a snapshot again gives the same folder, and
a merge that was stopped can be repeated. What is stored grows with the changes, not with
the number of snapshots times the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factline.sources.filesystem import FileSystem

SNAPSHOT = "snapshot"


def merged_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Names of the snapshots merged in full, in order."""
    fs = FileSystem(spark)
    folders = [f for f in fs.list_folders(root) if f.startswith(f"{SNAPSHOT}=") and fs.exists(f"{root}/{f}/_SUCCESS")]
    return sorted(f.partition("=")[2] for f in folders)


def _changes(spark: SparkSession, root: str, names: list[str], schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("present", T.BooleanType()), T.StructField(SNAPSHOT, T.StringType())])
    if not names:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*(f"{root}/{SNAPSHOT}={n}" for n in names))


def merge_snapshot(rows: DataFrame, root: str, snapshot: str, key: str) -> None:
    """Merge the states of one snapshot, one row per non-NULL ``key``, into the history under ``root``.

    Snapshots are merged in the order of their names; one that is merged already may come
    again only with the same rows, and changes nothing.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    done = merged_snapshots(spark, root)
    if done and snapshot < done[-1]:
        if snapshot in done:
            return
        raise ValueError(f"Snapshot {snapshot} can't be merged after {done[-1]}")
    state = F.struct(*rows.columns)
    changes = _changes(spark, root, [n for n in done if n < snapshot], rows.schema)
    latest = F.max_by(F.struct("present", state.alias("state")), SNAPSHOT).alias("latest")
    before = changes.groupBy(F.col(key).alias("known_key")).agg(latest).where("latest.present").select("known_key", F.col("latest.state").alias("before"))
    both = rows.select(F.col(key).alias("key"), state.alias("now")).join(before, F.col("key") == F.col("known_key"), "full_outer")
    gone = both.where("now IS NULL").select(*(F.col(f"before.{c}").alias(c) for c in rows.columns), F.lit(False).alias("present"))
    new = both.where(F.col("now").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))).select("now.*", F.lit(True).alias("present"))
    new.union(gone).write.mode("overwrite").parquet(f"{root}/{SNAPSHOT}={snapshot}")


def read_history(spark: SparkSession, root: str, key: str, schema: T.StructType) -> DataFrame:
    """One row per key and unbroken run of snapshots with the same state.

    ``valid_from`` is the first snapshot of the run, ``valid_to`` the one that ended it,
    NULL while the state holds.
    """
    root = root.rstrip("/")
    changes = _changes(spark, root, merged_snapshots(spark, root), schema)
    until = F.lead(SNAPSHOT).over(Window.partitionBy(key).orderBy(SNAPSHOT))
    return changes.withColumn("valid_to", until).where("present").select(*schema.fieldNames(), F.col(SNAPSHOT).alias("valid_from"), "valid_to")
