"""Exact duplicates of whole texts, found by content hash and confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factline.llm.shared import WHITE_SPACE


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; NULL counts as empty. Of equal texts the smallest id stays.

    Texts are grouped by their 128-bit content hash and, within it, by their
    bytes, so two texts that merely share the hash stay apart. Copies are
    combined before the shuffle: a text held by a third of all rows reaches its
    group as one row per task. Rows find their group by both digests, without
    their text. Rows that repeat an id share its verdict. An empty table gives
    an empty result.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    hashed = F.unhex(F.md5("text")).alias("content_hash"), F.sha2("text", 256).alias("text_sha256")
    groups = (
        rows.select("doc_id", "text", hashed[0])
        .groupBy("content_hash", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content_hash", hashed[1], "keep_id", "group_size")
    )
    return (
        rows.select("doc_id", *hashed)
        .join(groups, ["content_hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stands for its text and the number of its copies."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
