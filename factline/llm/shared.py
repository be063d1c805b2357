"""Helpers of the corpus operators: staged tables, column packing, let-bindings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
"""A run of ASCII white space, as a regular expression."""


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: the session's ``spark.checkpoint.dir``.

    A local session without that setting gets a new temporary folder. On a
    cluster the setting is required, because an executor's own disk is not seen
    by the others.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared folder and read it back.

    Later steps then start from the written table, so a lost executor costs only
    the tasks that read it, and nothing before it runs again.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, row): the two columns an operator works on, NULL text as empty,
    beside the whole row, so that no further column of ``df`` can clash with its own."""
    return df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.struct("*").alias("row"))


def numbered(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, row) as ``packed``, with a doc_id of each row's own: the given id and a number.

    It sorts as the given ids do, NULL first, and tells rows apart that repeat an id or
    have none. The rows are staged, so that they keep their numbers when read again.
    """
    own = F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("n"))
    rows = staged(df.select(own.alias("doc_id"), F.struct("*").alias("row")), "numbered-rows")
    return rows.select("doc_id", F.coalesce(F.col("row")[text_col], F.lit("")).alias("text"), "row")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def with_text(row: Column, columns: list[str], text: Column, text_col: str = "text") -> list[Column]:
    """The columns of a packed row with its text replaced, and ``n_chars``, where there is one, counted anew."""
    new = {text_col: text, "n_chars": F.char_length(text).cast("long")}
    return [(new[c] if c in new else row[c]).alias(c) for c in columns]
