"""Landed snapshots: one folder per landing, named by a UTC stamp.

``<base>/<yyyyMMdd_HHmmss>/<table>/`` holds the CSV part files of each
table, and ``COMPLETE.json`` beside them lists every file with its length. That
marker is written last, and a snapshot counts only while all files it lists are
there: also on a store where a folder appears file by file, a reader never takes
part of a snapshot for the whole. Snapshots that other tools copy in are ignored
until ``mark_complete`` is called for them. The latest snapshot is the greatest
complete folder name compared as text.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from factline.contracts import ORDER_CONTRACTS, TableContract
from factline.errors import SnapshotError
from factline.sources.csv import CSV_OPTIONS, DEFAULT_FILE_NAMES
from factline.sources.filesystem import FileSystem

STAMP_FORMAT = "%Y%m%d_%H%M%S"
MARKER = "COMPLETE.json"


def utc_stamp(now: datetime | None = None) -> str:
    """The snapshot name for a moment: ``yyyyMMdd_HHmmss`` in UTC."""
    now = now or datetime.now(timezone.utc)
    return now.astimezone(timezone.utc).strftime(STAMP_FORMAT)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV part files with a header, text unchanged, NULL empty."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def land_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    base: str,
    stamp: str | None = None,
    contracts: Sequence[TableContract] = ORDER_CONTRACTS,
) -> str:
    """Land every contract table under ``<base>/<stamp>``; returns the folder.

    Refuses, writing nothing, if a table is missing or the folder exists.
    Each table is written by the executors to a staging folder, which is
    renamed into place once all writes succeeded; the marker comes last.
    """
    missing = [c.name for c in contracts if tables.get(c.name) is None]
    if missing:
        raise SnapshotError(f"Refusing to land a snapshot without tables: {missing}")
    stamp = stamp or utc_stamp()
    base = base.rstrip("/")
    target = f"{base}/{stamp}"
    fs = FileSystem(spark)
    if fs.exists(target):
        raise SnapshotError(f"Snapshot already exists: {target}")
    staging = f"{base}/_landing-{stamp}-{uuid.uuid4().hex}"
    try:
        # The tables are independent jobs; submitting them together lets
        # the scheduler run them side by side.
        with ThreadPoolExecutor(max_workers=len(contracts)) as pool:
            writes = [pool.submit(write_csv, tables[c.name], f"{staging}/{c.file_name}") for c in contracts]
            errors = [w.exception() for w in writes]
        failed = [e for e in errors if e is not None]
        if failed:
            raise failed[0]
        if not fs.rename(staging, target):
            raise SnapshotError(f"Could not publish snapshot {target}")
        mark_complete(spark, target, {c.name: c.file_name for c in contracts})
    except BaseException:
        if fs.exists(staging):
            fs.remove_staged(staging)
        raise
    return target


def list_snapshots(spark: SparkSession, base: str) -> list[str]:
    """Visible folder names under ``base``, whether or not they look like stamps."""
    return FileSystem(spark).list_folders(base)


def mark_complete(spark: SparkSession, snapshot: str, file_names: Mapping[str, str] = DEFAULT_FILE_NAMES) -> None:
    """Declare that all files of a snapshot's tables are there; refuses if a table has none."""
    fs, snapshot = FileSystem(spark), snapshot.rstrip("/")
    check_tables(spark, snapshot, file_names)
    files = {name: fs.file_sizes(f"{snapshot}/{f}") for name, f in file_names.items()}
    fs.write_text(f"{snapshot}/{MARKER}", json.dumps(files))


def is_complete(spark: SparkSession, snapshot: str, file_names: Mapping[str, str] = DEFAULT_FILE_NAMES) -> bool:
    """True if the snapshot's marker names every table and all files that it lists are there in full."""
    fs, snapshot = FileSystem(spark), snapshot.rstrip("/")
    try:
        files = json.loads(fs.read_text(f"{snapshot}/{MARKER}") or "{}")
    except ValueError:  # still being written
        return False
    return all(name in files and files[name].items() <= fs.file_sizes(f"{snapshot}/{f}").items() for name, f in file_names.items())


def latest_snapshot(spark: SparkSession, base: str, file_names: Mapping[str, str] = DEFAULT_FILE_NAMES) -> str:
    """Path of the complete snapshot with the greatest name; fails naming ``base`` if none."""
    for name in sorted(list_snapshots(spark, base), reverse=True):
        if is_complete(spark, path := f"{base.rstrip('/')}/{name}", file_names):
            return path
    raise SnapshotError(f"No snapshot found under {base} that is complete")


def missing_tables(
    spark: SparkSession, snapshot: str, file_names: Mapping[str, str] = DEFAULT_FILE_NAMES
) -> list[str]:
    """Tables of the mapping with no data file in the snapshot folder."""
    fs = FileSystem(spark)
    return [n for n, f in file_names.items() if not fs.has_data(f"{snapshot.rstrip('/')}/{f}")]


def check_tables(spark: SparkSession, snapshot: str,
                 file_names: Mapping[str, str] = DEFAULT_FILE_NAMES) -> None:
    """Fail naming every table that has no file in the snapshot folder."""
    missing = missing_tables(spark, snapshot, file_names)
    if missing:
        raise SnapshotError(f"Snapshot {snapshot} is missing tables: {missing}")


def snapshot_completeness(
    spark: SparkSession, base: str, file_names: Mapping[str, str] = DEFAULT_FILE_NAMES
) -> DataFrame:
    """One row per (snapshot, table_name): whether the table's file is present."""
    fs = FileSystem(spark)
    rows = [
        (snap, name, fs.has_data(f"{base.rstrip('/')}/{snap}/{f}"))
        for snap in list_snapshots(spark, base)
        for name, f in file_names.items()
    ]
    return spark.createDataFrame(rows, "snapshot string, table_name string, present boolean")


def snapshot_report(
    spark: SparkSession, snapshot: str, file_names: Mapping[str, str] = DEFAULT_FILE_NAMES
) -> DataFrame:
    """Per table of a landed snapshot, read back: ``row_count`` and ``column_count``."""
    from pyspark.sql import functions as F

    from factline.functions.text import path_name
    from factline.sources.csv import read_csv_text

    frames = []
    for name, f in file_names.items():
        df = read_csv_text(spark, f"{snapshot.rstrip('/')}/{f}")
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_all_snapshots(spark: SparkSession, base: str, table: str,
                       file_names: Mapping[str, str] = DEFAULT_FILE_NAMES) -> DataFrame:
    """One table of every landed snapshot as one DataFrame, with ``snapshot``
    (the folder name) on each row; one distributed read over all folders."""
    from pyspark.sql import functions as F

    from factline.functions.text import path_name
    from factline.sources.csv import read_csv_text

    df = read_csv_text(spark, f"{base.rstrip('/')}/[!_.]*/{file_names[table]}")
    name = path_name("_metadata.file_path", above=2)
    return df.withColumn("snapshot", name)
