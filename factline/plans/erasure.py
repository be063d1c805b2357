"""Erase persons from stored runs and landed snapshots, as a privacy request demands.

Every request has a folder of its own. It first receives the customer records to erase,
because the snapshots that name them are rewritten later. Each run or table is then
replaced in two steps: the rows that stay are written to the request's folder, and only
when they are complete do they replace the old files. A request that was stopped is
repeated with the same folder: it finishes a replacement from those rows and skips what is
done, so no other row is ever lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factline.contracts import CUSTOMERS
from factline.sinks.runs import COMPRESSION, read_run, run_folder_sink
from factline.sources.csv import CSV_OPTIONS, DEFAULT_FILE_NAMES, read_csv_text
from factline.sources.filesystem import FileSystem
from factline.sources.snapshots import MARKER, mark_complete


def _replace(spark: SparkSession, request: str, name: str, rows: Callable[[], DataFrame],
             kept: Callable[[DataFrame], DataFrame], write: Callable[[DataFrame], None]) -> None:
    """Replace a stored table by the rows of it that stay, unless this request already did."""
    fs = FileSystem(spark)
    done, staged = f"{request}/done/{name}", f"{request}/kept/{name}"
    if fs.exists(done):
        return
    found_complete = fs.exists(f"{staged}/_SUCCESS")
    if not found_complete:
        kept(rows()).write.mode("overwrite").parquet(staged, compression=COMPRESSION)
    write(spark.read.parquet(staged))
    fs.mkdirs(done)
    if not found_complete:  # else another run of this request made it, and it holds no erased row
        fs.remove_staged(staged)


def erase_persons(spark: SparkSession, listed: DataFrame, request: str, snapshots: Sequence[str], runs_root: str) -> None:
    """Erase the persons in ``listed`` (customer_unique_id) from runs and snapshots.

    A customer record is erased if any row of the snapshots pairs it with a listed
    person, even if others pair it with someone else. Every run under ``runs_root`` loses
    the facts of those records; the customers table of each snapshot loses their rows and
    all rows of listed persons. Runs without such facts are left as they are. The request's
    folder keeps the list of erased records as proof of what was done.
    """
    fs, request = FileSystem(spark), request.rstrip("/")
    snapshots = [s.rstrip("/") for s in snapshots]
    listed = listed.select(F.col("customer_unique_id").alias("person")).where("person IS NOT NULL").distinct()
    if not fs.exists(f"{request}/records/_SUCCESS"):
        tables = [read_csv_text(spark, f"{s}/{CUSTOMERS.file_name}").select("customer_id", "customer_unique_id") for s in snapshots]
        pairs = reduce(DataFrame.union, tables).where("customer_id IS NOT NULL")
        found = pairs.join(listed, F.col("customer_unique_id") == F.col("person"), "left_semi")
        found.select(F.col("customer_id").alias("record")).distinct().write.mode("overwrite").parquet(f"{request}/records")
    records = spark.read.schema("record string").parquet(f"{request}/records")
    of_record, of_person = F.col("customer_id") == F.col("record"), F.col("customer_unique_id") == F.col("person")

    def without_records(rows: DataFrame) -> DataFrame:
        return rows.join(records, of_record, "left_anti")

    begun = {name.removeprefix("run-") for name in fs.list_folders(f"{request}/kept") if name.startswith("run-")}
    for run_id in sorted(begun.union(fs.list_folders(runs_root))):  # the folder of a run may be missing where a replacement stopped
        if run_id in begun or not read_run(spark, runs_root, run_id).join(records, of_record, "left_semi").isEmpty():
            _replace(spark, request, f"run-{run_id}", lambda run_id=run_id: read_run(spark, runs_root, run_id), without_records, run_folder_sink(runs_root, run_id))

    for snapshot in snapshots:
        path = f"{snapshot}/{CUSTOMERS.file_name}"
        _replace(
            spark, request, f"snapshot-{snapshot.rpartition('/')[2]}", lambda path=path: read_csv_text(spark, path),
            lambda rows: without_records(rows).join(listed, of_person, "left_anti"),
            lambda rows, path=path: rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path),
        )
        if fs.exists(f"{snapshot}/{MARKER}"):
            mark_complete(spark, snapshot, {n: f for n, f in DEFAULT_FILE_NAMES.items() if fs.has_data(f"{snapshot}/{f}")})
