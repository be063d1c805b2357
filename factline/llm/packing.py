"""Packing of documents into token sequences of one length, planned on the histogram of lengths.

Documents are cut into full windows and a rest. Lengths of rests are counted in
steps of a few tokens. All combinations of up to three steps that fill a window are
enumerated; non-negative least squares says how often to repeat each, so that
together they use up the histogram. What rounding leaves is packed greedily, again by
length and not by document. The plan's size thus depends on the window only, and each
piece finds its sequence by its number among the pieces of its length.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from factline.llm.shared import staged
from factline.llm.token_ids import ids_crc32, token_ids

VOCABULARY = "byte_bpe_50k.json"
END_ID = 1
WINDOW = 2048
STEP = 8
"""Tokens per step of the histogram; a piece takes up its length rounded up to steps."""

SOLVER_ROUNDS = 400


def combinations(steps: int) -> np.ndarray:
    """All (a, b, c) with a >= b >= c >= 0 and a + b + c = ``steps``."""
    a, b = np.meshgrid(np.arange(1, steps + 1), np.arange(steps + 1), indexing="ij")
    c = steps - a - b
    fits = (c >= 0) & (a >= b) & (b >= c)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """x >= 0 that brings the lengths used by x repeats of each combination closest to ``histogram``.

    Multiplicative updates keep x non-negative and never raise the squared error.
    """
    target = histogram.astype(float)
    target[0] = 0
    weight = (combos > 0).astype(float)
    wanted = (target[combos] * weight).sum(axis=1)
    x = np.where(wanted > 0, target[combos].min(axis=1, where=combos > 0, initial=np.inf) / len(combos) + 1e-9, 0)
    for _ in range(SOLVER_ROUNDS):
        used = np.bincount(combos.ravel(), (weight * x[:, None]).ravel(), len(histogram))
        x *= wanted / np.maximum((used[combos] * weight).sum(axis=1), 1e-12)
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """[(steps of the pieces in a sequence, repeats)] that use up ``histogram``, whose index is a length in steps."""
    left, plan, steps = histogram.astype(np.int64), [], len(histogram) - 1

    def take(pattern: list[int], most: int) -> None:
        kinds, times = np.unique(pattern, return_counts=True)
        repeats = min(most, int((left[kinds] // times).min()))
        if repeats > 0:
            left[kinds] -= repeats * times
            plan.append((tuple(pattern), repeats))

    combos = combinations(steps)
    counts = repeat_counts(combos, histogram)
    for i in np.argsort(-counts, kind="stable"):
        if counts[i] < 0.5:
            break
        take([int(s) for s in combos[i] if s], round(float(counts[i])))
    while (rest := np.flatnonzero(left)).size:  # greedily: the longest piece, then the longest that still fits, and so on
        pattern, room, free = [], steps, left.copy()
        while (fitting := rest[(rest <= room) & (free[rest] > 0)]).size:
            pattern.append(int(fitting[-1]))
            free[pattern[-1]] -= 1
            room -= pattern[-1]
        take(pattern, int(left.max()))
    return plan


def pack(pieces: DataFrame, window: int = WINDOW, step: int = STEP) -> DataFrame:
    """``pieces`` (piece, length) with sequence_id and slot, its place among the pieces of the sequence.

    Pieces of one length are numbered within small groups, to which each group's
    start is added, so a length that a third of all pieces share is no single
    task's work. Only the histogram of lengths reaches the driver.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("steps", F.ceil(F.col("length") / step).cast("int")).withColumn("part", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    sizes = keyed.groupBy("steps", "part").agg(F.count("*").alias("n"))
    before = sizes.select("steps", "part", (F.sum("n").over(Window.partitionBy("steps").orderBy("part")) - F.col("n")).alias("before"))
    histogram = np.zeros(-(-window // step) + 1, np.int64)
    for row in sizes.groupBy("steps").agg(F.sum("n").alias("n")).collect():
        histogram[row["steps"]] = row["n"]

    slots, sequences, used = [], 0, np.zeros(len(histogram), np.int64)
    for pattern, repeats in packing_plan(histogram):
        for slot, steps in enumerate(pattern):
            slots.append((steps, used[steps], sequences, slot))
            used[steps] += repeats
        sequences += repeats
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    shift = 1 << 48
    firsts = slots[:, 0] * shift + slots[:, 1]

    @F.arrow_udf(LongType())
    def place(steps: pa.Array, number: pa.Array) -> pa.Array:
        key = np.asarray(steps, np.int64) * shift + np.asarray(number, np.int64)
        at = np.searchsorted(firsts, key, side="right") - 1
        return pa.array((slots[at, 2] + key - firsts[at]) * len(histogram) + slots[at, 3])

    number = F.row_number().over(Window.partitionBy("steps", "part").orderBy("piece")) - 1
    numbered = keyed.withColumn("number", number).join(before, ["steps", "part"])
    placed = numbered.withColumn("place", place(F.col("steps"), F.col("before") + F.col("number")))
    base = F.lit(len(histogram))
    return placed.select("piece", "length", F.expr(f"place div {len(histogram)}").alias("sequence_id"), (F.col("place") % base).alias("slot"))


def packed_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Per piece of a document: doc_id, start, doc_tokens, sequence_id, offset, ids.

    Every text is encoded whole and followed by ``end_id``, so NULL and empty
    texts are a piece of one token. ``start`` counts the document's ids before the
    piece, ``offset`` those before it in its sequence. Rows that repeat an id are
    packed each. An empty table gives an empty result.
    """
    encoded = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), token_ids(F.col(text_col), vocabulary, end_id).alias("ids"))
    tokens = staged(encoded, "packing-ids")
    cuts = F.sequence(F.lit(0), F.expr(f"(size(ids) - 1) div {window}").cast("int"))
    pieces = tokens.select("row", F.size("ids").alias("n"), F.explode(cuts).alias("cut")).select(
        F.struct("row", "cut").alias("piece"), F.least(F.lit(window), F.col("n") - F.col("cut") * window).alias("length")
    )
    sequence = Window.partitionBy("sequence_id").orderBy("slot")
    offset = F.sum("length").over(sequence) - F.col("length")
    placed = pack(pieces, window).withColumn("offset", offset).groupBy("piece.row").agg(F.collect_list(F.struct("piece.cut", "sequence_id", "offset")).alias("pieces"))
    cut = F.transform("pieces", lambda p: F.struct((p["cut"] * window).cast("long").alias("start"), p["sequence_id"].alias("sequence_id"), p["offset"].alias("offset"), F.slice("ids", p["cut"] * window + 1, window).alias("ids")))
    joined = tokens.join(placed, "row").select("doc_id", F.size("ids").cast("long").alias("doc_tokens"), F.explode(cut).alias("p"))
    return joined.select("doc_id", "p.start", "doc_tokens", "p.sequence_id", "p.offset", "p.ids")


def packed_pieces(docs: DataFrame, vocabulary_folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with the checksum of its ids."""
    packed = packed_documents(docs, os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packed.select("doc_id", "start", F.size("ids").cast("long").alias("length"), ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packed_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
