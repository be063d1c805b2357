"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is its set of five-word shingles, each weighted by how often it occurs.
Every shingle sends out arrivals of a Poisson process whose rate is its weight; each
arrival hits a random register, and a register keeps the shingle that came first. Two
documents agree in a register with the probability Jaccard similarity of their
weighted shingles. A shingle stops as soon as its next arrival is later than all that
the registers hold. Documents that repeat shingles get a second signature with all
weights 1, because copies that repeat a passage a different number of times are alike
only as plain sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factline.llm.components import connected_groups
from factline.llm.shared import staged
from factline.llm.words import MIX, codes, mixed, runs, words_of

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 6
"""At similarity 0.8 of their plain sets, two documents share at least one of the bands with probability 0.998."""

MARKS = 4
"""64-bit words of marks per document: each shingle flips one bit, so sets that differ little have nearly equal marks."""

BATCH_SHINGLES = 1_000_000

MORE_HEADS = 16
"""Each round compares so many times more members of a bucket with the others than the one before."""


def shingles(text: str | None) -> np.ndarray:
    """A code per five-word window; texts of fewer words, empty ones too, have one for the whole."""
    words = codes(words_of(text))
    return runs(words, min(SHINGLE, len(words))) if len(words) else np.zeros(1, np.uint64)


def shingle_set(elements: np.ndarray) -> np.ndarray:
    """The distinct shingles, in order, by 32 bits of their codes, as they are compared."""
    return np.unique(elements.astype(np.uint32))


def marks(shingle_set: np.ndarray) -> np.ndarray:
    """``MARKS`` words; two sets differ in at least as many shingles as their marks in bits."""
    flips = np.bincount((mixed(shingle_set.astype(np.uint64)) % np.uint64(64 * MARKS)).astype(np.int64), minlength=64 * MARKS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, count: int, registers: int) -> np.ndarray:
    """ProbMinHash registers of ``count`` weighted sets at once.

    ``owner`` says which set an element belongs to. Rounds go over the elements
    that may still arrive before the latest register of their set.
    """
    first = np.full(count * registers, np.inf)
    holder = np.zeros(count * registers, np.uint64)
    time, turn = np.zeros(len(elements)), np.zeros(1, np.uint64)
    while len(elements):
        turn += MIX
        draw = mixed(elements + turn)
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(float) / 2**53) / weights
        hit = owner * registers + (mixed(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, hit, time)
        won = first[hit] == time
        holder[hit[won]] = elements[won]
        on = time < first.reshape(count, registers).max(axis=1)[owner]
        elements, weights, owner, time = elements[on], weights[on], owner[on], time[on]
    return holder.reshape(count, registers)


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, band keys, marks, number of distinct shingles) of documents."""

    def lists(values: np.ndarray, owner: np.ndarray, count: int) -> pa.ListArray:
        """``count`` lists, each of the rows of ``values`` that it owns."""
        ends = np.cumsum(np.bincount(owner, minlength=count)) * values.shape[1]
        ordered = values[np.argsort(owner, kind="stable")]
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ordered.ravel().view(np.int64)))

    def keyed(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        unique = [np.unique(s, return_counts=True) for s in sets]
        each = np.arange(len(sets))
        repeating = np.array([i for i, (_, c) in enumerate(unique) if c.max() > 1], np.int64)
        signed = unique + [(unique[i][0], np.ones(len(unique[i][0]))) for i in repeating]
        owner = np.repeat(np.arange(len(signed)), [len(u) for u, _ in signed])
        found = signatures(np.concatenate([u for u, _ in signed]), np.concatenate([c for _, c in signed]).astype(float), owner, len(signed), BANDS * ROWS)
        keys = np.zeros((len(signed), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            keys = mixed(keys * MIX + found[:, row::ROWS])
        compared = [shingle_set(u) for u, _ in unique]
        columns = [ids, lists(keys, np.append(each, repeating), len(sets)), lists(np.stack([marks(c) for c in compared]), each, len(sets)), pa.array([len(c) for c in compared], pa.int32())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "keys", "marks", "n_shingles"])

    for batch in batches:
        start, sets, size = 0, [], 0
        for row, text in enumerate(batch.column("text")):
            sets.append(shingles(text.as_py()))
            size += len(sets[-1])
            if size >= BATCH_SHINGLES or row == batch.num_rows - 1:
                yield keyed(batch.column("doc_id").slice(start, len(sets)), sets)
                start, sets, size = row + 1, [], 0


def _set_column() -> Callable[[str], Column]:
    @F.arrow_udf("array<int>")
    def as_set(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(shingles(t.as_py())).view(np.int32) for t in texts]
        return pa.array(sets, pa.list_(pa.int32()))

    return as_set


def _may_be_similar() -> Column:
    """False for pairs whose marks differ in more bits than similar sets of their sizes can differ in shingles."""
    bits = sum((F.bit_count(F.col("marks")[i].bitwiseXOR(F.col("head_marks")[i])) for i in range(MARKS)), F.lit(0))
    return bits * (1 + SIMILARITY) <= (F.col("n_shingles") + F.col("head_shingles")) * (1 - SIMILARITY) + 1e-6


def similar_groups(docs: DataFrame) -> DataFrame:
    """(id, group_id, group_size) of the documents (doc_id, text) that have near-duplicates.

    Documents are linked at a Jaccard similarity of their shingle sets of 0.8 or
    more. Candidates share a bucket, that is, all registers of a band. The first
    round compares one member of each bucket, the one that shares most buckets with
    others, with all the rest. That joins nearly all of a large group of copies.
    Later rounds compare the members outside of the bucket's largest group with all
    that aren't in their own group, ever more of them at a time. A bucket is done
    when those left are in one group, so no two candidates are left unjudged, while
    thousands of similar documents cost about one comparison each. Inside the
    bucket, marks rule out most pairs that are not similar, and never one that is;
    only the rest are paired and compared by their shingles.
    """
    ids = docs.schema["doc_id"].dataType.simpleString()
    keys = staged(docs.select("doc_id", "text").mapInArrow(_bands, f"doc_id {ids}, keys array<long>, marks array<long>, n_shingles int"), "band-keys")
    entries = keys.select("doc_id", F.explode("keys").alias("key")).distinct()
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = staged(entries.join(shared, "key"), "buckets")
    weight = entries.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    sets = staged(docs.select("doc_id", "text").join(weight.select("doc_id"), "doc_id").select("doc_id", _set_column()("text").alias("set")), "shingle-sets")
    details = keys.select("doc_id", "marks", "n_shingles").distinct().join(weight, "doc_id")
    waiting = staged(entries.select("doc_id", "key").join(details, "doc_id").withColumns({"group_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}), "buckets")
    links = entries.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).where("false")
    groups = links.select(F.col("a").alias("id"), F.col("b").alias("group_id"), F.lit(1).cast("long").alias("group_size"))
    waiting, heads_at_once = waiting.withColumn("largest", F.lit(None).cast(ids)), 1
    while not waiting.isEmpty():
        order = Window.partitionBy("key").orderBy("group_size", F.desc("weight"), "doc_id")
        outside = waiting.where("largest IS NULL OR group_id != largest")
        heads = outside.withColumn("n", F.row_number().over(order)).where(F.col("n") <= heads_at_once)
        names = {"doc_id": "head", "group_id": "head_group", "marks": "head_marks", "n_shingles": "head_shingles"}
        heads = staged(heads.select("key", *(F.col(c).alias(name) for c, name in names.items())), "heads")
        pairs = waiting.join(heads, "key").where((F.col("group_id") != F.col("head_group")) & _may_be_similar())
        pairs = pairs.select(F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b")).distinct()
        common = F.size(F.array_intersect("set", "other"))
        alike = common >= SIMILARITY * (F.size("set") + F.size("other") - common)
        left, right = sets.select(F.col("doc_id").alias("a"), "set"), sets.select(F.col("doc_id").alias("b"), F.col("set").alias("other"))
        found = pairs.join(left, "a").join(right, "b").where(alike).select("a", "b")
        links = staged(groups.select(F.col("id").alias("a"), F.col("group_id").alias("b")).union(found), "similar-pairs")
        groups = connected_groups(links)
        groups = staged(groups.join(groups.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("id", "group_id", "group_size"), "near-groups")
        rest = waiting.join(heads.select("key", F.col("head").alias("doc_id")), ["key", "doc_id"], "left_anti").select("key", "doc_id", "marks", "n_shingles", "weight")
        rest = rest.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        rest = rest.withColumns({"group_id": F.coalesce("group_id", "doc_id"), "group_size": F.coalesce("group_size", F.lit(1).cast("long"))})
        largest = F.max_by("group_id", F.struct("group_size", "group_id")).alias("largest")
        several = rest.groupBy("key").agg(F.min("group_id").alias("a"), F.max("group_id").alias("b"), largest).where("a != b").select("key", "largest")
        waiting, heads_at_once = staged(rest.join(several, "key"), "buckets"), heads_at_once * MORE_HEADS
    return groups


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept.

    Documents of ``similar_groups``, linked directly or through others, form a
    group, of which the smallest id stays. Texts of fewer than five words match
    only if all their words do; NULL and empty texts match each other. Rows that
    repeat an id count as one document. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    member = similar_groups(rows).withColumnRenamed("id", "doc_id")
    keep = F.coalesce("group_id", "doc_id")
    return rows.select("doc_id").join(member, "doc_id", "left").select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), (keep == F.col("doc_id")).alias("kept"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stands for its group of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
