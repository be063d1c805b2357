"""Where fact runs go, and how readers see them.

Three layouts, each on its own root so that one reader never picks up
another's files:

* run folders: ``<root>/<run_id>/`` per run; a rerun with the same id
  replaces only that folder. Reading the root gives every run, so reruns
  under new ids add copies, on purpose.
* latest only: one fixed folder that shows the last run only.
* run partitions: ``<root>/run_timestamp=<t>/``; a rerun overwrites only its
  own partition (dynamic partition overwrite), and a filter on
  ``run_timestamp`` reads only that partition.

Writes go through Spark's commit protocol: files appear in the target only
when the job commits, and an aborted job leaves no data files behind.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factline.functions.text import path_name
from factline.contracts import FACT_SCHEMA
from factline.sources.filesystem import FileSystem

Sink = Callable[[DataFrame], None]

COMPRESSION = "zstd"
"""Of stored facts: most of a row are random ids, which Spark's default codec leaves at full length."""

VERSIONS, PUBLISHED = "_versions", "_published"
"""Folders of the latest-only layout: the two versions, and one entry per publication."""


def run_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{run_id}"


def run_folder_sink(root: str, run_id: str) -> Sink:
    """Write the facts as unpartitioned Parquet to ``<root>/<run_id>``, replacing only it."""
    def write(df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(run_path(root, run_id), compression=COMPRESSION)
    return write


def clear_run(spark: SparkSession, root: str, run_id: str, schema: T.StructType = FACT_SCHEMA) -> None:
    """Leave an earlier run of this id with no rows; nothing happens if there was none."""
    if FileSystem(spark).has_data(run_path(root, run_id)):
        run_folder_sink(root, run_id)(spark.createDataFrame([], schema))


def _latest_version(spark: SparkSession, path: str) -> tuple[int, str]:
    """Number of the last publication under ``path`` and the name of its folder."""
    published = FileSystem(spark).list_folders(f"{path.rstrip('/')}/{PUBLISHED}")
    number, _, name = max(published, default="0-").partition("-")
    return int(number), name


def latest_only_sink(path: str) -> Sink:
    """Replace the facts that ``read_latest`` returns with those of this run.

    Two folders take turns. A run is written to the one that is not being read; then a
    new entry, whose name says which folder is valid, publishes it in one step. Readers
    see the last run until then, also if this one fails or is stopped, and never an
    empty or mixed folder. Only a reader that is still at work when a second run after
    its own begins can lose files.
    """
    def write(df: DataFrame) -> None:
        number, current = _latest_version(df.sparkSession, path)
        name = "a" if current != "a" else "b"
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{VERSIONS}/{name}", compression=COMPRESSION)
        FileSystem(df.sparkSession).mkdirs(f"{path.rstrip('/')}/{PUBLISHED}/{number + 1:012d}-{name}")
    return write


def run_partition_sink(root: str, run_timestamp: str) -> Sink:
    """Write the facts as the ``run_timestamp`` partition of ``root``, replacing only it."""
    def write(df: DataFrame) -> None:
        (
            df.withColumn("run_timestamp", F.lit(run_timestamp))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_timestamp")
            .parquet(root, compression=COMPRESSION)
        )
    return write


def read_run(spark: SparkSession, root: str, run_id: str, schema: T.StructType = FACT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(run_path(root, run_id))


def read_all_runs(spark: SparkSession, root: str, schema: T.StructType = FACT_SCHEMA) -> DataFrame:
    """Every run folder under ``root`` as one table, with ``run_id`` from the folder name."""
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)
    run_id = path_name("_metadata.file_path", above=1)
    return df.select(*schema.fieldNames(), run_id.alias("run_id"))


def read_run_partitions(spark: SparkSession, root: str, schema: T.StructType = FACT_SCHEMA) -> DataFrame:
    """The run-partitioned table with its ``run_timestamp`` column (read as text)."""
    full = T.StructType([*schema.fields, T.StructField("run_timestamp", T.StringType())])
    return spark.read.schema(full).parquet(root)


def read_latest(spark: SparkSession, path: str, schema: T.StructType = FACT_SCHEMA) -> DataFrame:
    """The facts of the last run that ``latest_only_sink`` published under ``path``; empty before the first."""
    _, name = _latest_version(spark, path)
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{VERSIONS}/{name}") if name else spark.createDataFrame([], schema)


def publish_table(
    spark: SparkSession,
    database: str,
    table: str,
    root: str,
    database_location: str | None = None,
    schema: T.StructType = FACT_SCHEMA,
) -> str:
    """Create (if absent) a database and an external Parquet table over the run root.

    The table reads the files in place, every run folder included; call
    ``refresh_table`` after each run so queries see new files.
    """
    def quoted(path: str) -> str:
        return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"

    where = f" LOCATION {quoted(database_location)}" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    name = f"`{database}`.`{table}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {quoted(root)}"
    )
    details = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}

    def bare(path: str) -> str:
        return re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//)?", "/", path or "").replace("//", "/").rstrip("/")

    if bare(details.get("Location", "")) != bare(root):
        raise ValueError(f"Table {database}.{table} already exists over {details.get('Location')}, not {root}")
    return f"{database}.{table}"


def refresh_table(spark: SparkSession, qualified_name: str) -> None:
    spark.catalog.refreshTable(qualified_name)


def run_differences(spark: SparkSession, root: str, before: str, after: str,
                    schema: T.StructType = FACT_SCHEMA) -> DataFrame:
    """Fact rows that differ between two runs: one row per distinct differing
    row, with ``change`` ('added' or 'removed') and ``copies``.

    Rows are compared as whole rows and as multisets: a row present three
    times in ``after`` and once in ``before`` gives ``added`` with 2 copies.
    Both runs are read as one union with a signed count (+1 after, -1
    before) and summed per distinct row: one shuffle, aggregated partially
    on every partition, so a row repeated many times costs one count, not
    one task holding its copies.
    """
    cols = schema.fieldNames()
    signed = read_run(spark, root, before, schema).withColumn("__d", F.lit(-1)).unionByName(
        read_run(spark, root, after, schema).withColumn("__d", F.lit(1))
    )
    delta = signed.groupBy(*cols).agg(F.sum("__d").alias("__delta")).where(F.col("__delta") != 0)
    return delta.select(
        *cols,
        F.when(F.col("__delta") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("__delta")).cast("bigint").alias("copies"),
    )
