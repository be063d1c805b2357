"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents that it keeps with all
their columns; the last one returns where each piece of a document is packed. ``run``
writes every stage's result to the session's shared folder and starts the next one from
there, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factline.llm.line_dedup import without_repeated_lines
from factline.llm.minhash_dedup import near_duplicates
from factline.llm.packing import packed_pieces
from factline.llm.quality_rules import quality_verdicts
from factline.llm.shared import numbered, staged
from factline.llm.substring_dedup import without_repeated_passages


def _only_kept(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of a ``numbered`` table that their own verdict keeps."""
    kept = verdicts.where("kept").select(F.col("doc_id").alias("kept_id"))
    return rows.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi").select("row.*")


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, each row judged by itself, whatever its id. NULL and empty texts fail."""
    rows = numbered(docs)
    return _only_kept(rows, quality_verdicts(rows.select("doc_id", "text", "row.source")))


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that repeat an earlier one."""
    return without_repeated_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates, the one of smallest id, NULL first; empty texts are copies of each other."""
    rows = numbered(docs)
    return _only_kept(rows, near_duplicates(rows))


def repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that occur more than once."""
    return without_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each piece of each document in token sequences of one length."""
    return packed_pieces(docs)


STAGES = [("quality rules", quality), ("line dedup", repeated_lines), ("near-duplicates", near_copies), ("substring dedup", repeated_text), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``. An empty table gives an empty result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
