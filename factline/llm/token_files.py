"""Token files: ids ranked by frequency, in byte-aligned variable-length coding.

A frequent id gets a small rank and so few bytes. Two bits per value in separate
control bytes say how many bytes it takes; a table from control byte to the four
lengths lets numpy decode a document without a loop over values.

A token file is a Parquet file, so that any store Spark reaches can hold it. Files and
the rows in them follow the documents' ids in ascending order. Each row has a document's
id, its place in the file, its number of ids, the control bytes and the data bytes.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factline.llm.shared import shared_folder, staged
from factline.llm.token_ids import ids_crc32, token_ids

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)], np.int64)
"""Bytes of each of the four values that a control byte stands for."""

PACKED = "count long, controls binary, data binary"


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of unsigned 32-bit values."""
    values = np.concatenate([values, np.zeros(-len(values) % 4, values.dtype)]).astype("<u4")
    lengths = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    quads = (lengths - 1).reshape(-1, 4)
    controls = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4) < lengths[:, None]
    return controls.astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_values(controls: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` values, by table lookup."""
    lengths = LENGTHS[np.frombuffer(controls, np.uint8)].ravel()
    at = np.cumsum(lengths) - lengths
    raw = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(4, np.uint8)])
    values = np.zeros(len(lengths), np.uint32)
    for i in range(4):
        values |= np.where(lengths > i, raw[at + i], 0).astype(np.uint32) << np.uint32(8 * i)
    return values[:count]


def ids_by_frequency(tokens: DataFrame) -> np.ndarray:
    """All ids in ``tokens.ids``, the most frequent first, ties by id. As long as the vocabulary at most."""

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    return np.array([r["id"] for r in sorted(rows, key=lambda r: (-r["n"], r["id"]))], np.int64)


def write_token_files(tokens: DataFrame, by_rank: np.ndarray, path: str) -> None:
    """Write ``tokens`` (doc_id, ids) as token files to the new folder ``path``, in ascending order of doc_id."""
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)

    @F.arrow_udf(PACKED)
    def packed(lists: pa.Array) -> pa.Array:
        ranks, at = rank_of[lists.values.to_numpy(zero_copy_only=False)], lists.offsets.to_numpy()
        controls, data = zip(*(pack_values(ranks[a:b]) for a, b in zip(at[:-1], at[1:]))) if len(lists) else ((), ())
        return pa.StructArray.from_arrays([pa.array(np.diff(at), pa.int64()), pa.array(controls, pa.binary()), pa.array(data, pa.binary())], ["count", "controls", "data"])

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the file's number and the ids before each document in it."""
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = start + np.cumsum(batch.column("count").to_numpy())
            starts = ends - batch.column("count").to_numpy()
            start = int(ends[-1]) if len(ends) else start
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ends), shard)), pa.array(starts), *batch.columns], ["shard", "at", *batch.schema.names])

    ids = tokens.schema["doc_id"].dataType.simpleString()
    ordered = tokens.select("doc_id", packed("ids").alias("p")).select("doc_id", "p.*").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(placed, f"shard long, at long, doc_id {ids}, {PACKED}").write.parquet(path)


def read_token_files(spark: SparkSession, by_rank: np.ndarray, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document in the files; start: the ids of all documents before it."""

    @F.arrow_udf("array<int>")
    def unpacked(counts: pa.Array, controls: pa.Array, data: pa.Array) -> pa.Array:
        ids = [by_rank[unpack_values(c.as_py(), d.as_py(), n.as_py())].astype(np.int32) for n, c, d in zip(counts, controls, data)]
        return pa.array(ids, pa.list_(pa.int32()))

    files = spark.read.parquet(path)
    sizes = files.groupBy("shard").agg(F.sum("count").alias("n"))
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    joined = files.join(F.broadcast(before), "shard")  # a row per file, so no more than shuffle partitions
    return joined.select("doc_id", (F.col("before") + F.col("at")).alias("start"), unpacked("count", "controls", "data").alias("ids"))


def token_round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Write all texts as token files in the session's shared folder and read them back: (doc_id, start, ids).

    Every text, NULL and empty ones too, ends with ``end_id``. Rows that repeat
    an id are all written, in any order among themselves. An empty table gives
    an empty result.
    """
    tokens = staged(docs.select(F.col(id_col).alias("doc_id"), token_ids(F.col(text_col), vocabulary, end_id).alias("ids")), "token-ids")
    by_rank = ids_by_frequency(tokens)
    path = f"{shared_folder(docs.sparkSession)}/token-files-{uuid.uuid4().hex}"
    write_token_files(tokens, by_rank, path)
    return read_token_files(docs.sparkSession, by_rank, path)


def document_token_files(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Every document's place, token count and checksum as read back from the token files."""
    vocabulary = os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    read = token_round_trip(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)
    return read.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"))
