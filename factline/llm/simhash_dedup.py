"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

The fingerprint is cut into three segments, and each is read as a word of the binary
Golay code, whose 4,096 codewords lie so that every 23-bit word is within three bits of
exactly one. A segment's keys are the codewords nearest to it and to its neighbours one
bit away, six at most; segments that differ in up to two bits have a key in common. Two
different bits leave one of three segments untouched, so the exact value of a segment
with a key of the next one finds every pair. Candidates are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from factline.llm.components import connected_groups
from factline.llm.shared import staged

SHINGLE, SEED, DIFFERENT_BITS = 3, 42, 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))
"""First bit and number of bits of each segment."""

GENERATOR = 0b101011100011
"""Generator polynomial of the binary Golay code of length 23."""

CHUNK = 1 << 17
"""Shingles whose bits are counted at once."""

CROWDED = 128
"""Fingerprints under one key from which comparing all of them costs more than looking up each one's neighbours."""

ASCII_LOWER = bytes(b | 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None) -> int:
    """64 bits, each 1 if it is set in more than half of the hashes of the text's three-word shingles.

    Repeated shingles count each time. A text of fewer words has one shingle, one of none the fingerprint 0.
    """
    words = (text or "").encode("utf-8").translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends, size = np.cumsum(length), min(SHINGLE, len(words))
    starts = ends - length
    ones, count = np.zeros(64, np.int64), len(words) - size + 1
    for at in range(0, count, CHUNK):
        to = min(at + CHUNK, count)
        shingles = map(joined.__getitem__, map(slice, starts[at:to].tolist(), (ends[at + size - 1 : to + size - 1] - 1).tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"), to - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _remainders() -> np.ndarray:
    """Remainder of each 23-bit word with a single set bit, divided by the generator polynomial."""
    found = []
    for bit in range(23):
        value = 1 << bit
        for top in range(bit, 10, -1):
            if value >> top & 1:
                value ^= GENERATOR << (top - 11)
        found.append(value)
    return np.array(found, np.int64)


REMAINDERS = _remainders()
ERRORS = np.zeros(2048, np.int64)
"""By remainder, the bits (three at most) in which a word differs from its codeword."""
for _n in range(4):
    for _bits in combinations(range(23), _n):
        ERRORS[np.bitwise_xor.reduce(REMAINDERS[list(_bits)])] = sum(1 << b for b in _bits)


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Number (12 bits) of the codeword nearest to each 23-bit word."""
    remainder = np.zeros_like(words)
    for bit, value in enumerate(REMAINDERS):
        remainder ^= (words >> bit & 1) * value
    return (words ^ ERRORS[remainder]) >> 11


def segment_keys(words: np.ndarray) -> np.ndarray:
    """Per 23-bit word the codewords nearest to it and to each word one bit away, with repeats."""
    flips = np.append(0, 1 << np.arange(23))
    return codeword_index((words[:, None] ^ flips).ravel()).reshape(-1, 24)


def search_keys(fingerprints: pa.Array) -> pa.Array:
    """Per fingerprint its keys; two that differ in at most two bits have one in common."""
    values = fingerprints.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    cut = [(values >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    keys = [((np.int64(i) << 22 | cut[i])[:, None] << 12) | segment_keys(cut[(i + 1) % 3]) for i in range(3)]
    return pa.array([np.unique(k) for k in np.concatenate(keys, axis=1)], pa.list_(pa.int64()))


def _fingerprints() -> Callable[[str], Column]:
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py()) for t in texts], np.uint64).view(np.int64))

    return of_texts


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """(a, b): links that join every two distinct values of ``print`` within two bits, directly or through others.

    Under a crowded key, fingerprints aren't compared with each other. Each names the 65
    values within one bit of itself. Those that name the same value are within two bits,
    and all within two bits name one in common, so a link to the least of them is enough.
    """
    keys = F.arrow_udf(search_keys, "array<long>")
    entries = staged(prints.select("print", F.explode(keys("print")).alias("key")), "fingerprint-keys")
    sizes = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = entries.join(sizes, "key")
    few, crowded = entries.where(F.col("n") <= CROWDED), entries.where(F.col("n") > CROWDED).select("print").distinct()
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= DIFFERENT_BITS
    pairs = few.join(few.select("key", F.col("print").alias("other")), "key").where((F.col("print") > F.col("other")) & near)
    flips = F.array(*(F.lit(v) for v in [0, *(1 << b for b in range(63)), -(1 << 63)]))
    around = crowded.select("print", F.explode(flips).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("between"))
    least = around.groupBy("between").agg(F.min("print").alias("least"), F.count("*").alias("n")).where("n > 1")
    stars = around.join(least, "between").where("print != least").select("print", "least")
    return pairs.select(F.col("print").alias("a"), F.col("other").alias("b")).union(stars).distinct()


def fingerprint_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, print (the fingerprint as a signed number), component_id.

    Documents are linked if their fingerprints differ in at most two bits;
    ``component_id`` is the smallest id that a document reaches over links, its own
    included. Equal fingerprints are looked up once, however many documents have them.
    NULL and empty texts have the fingerprint 0 and are linked like others. Rows that
    repeat an id are documents of their own; NULL ids are never the smallest unless
    there is no other. An empty table gives an empty result.
    """
    rows = staged(docs.select(F.col(id_col).alias("doc_id"), _fingerprints()(F.col(text_col)).alias("print")), "fingerprints")
    prints = staged(rows.groupBy("print").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    groups = connected_groups(linked_fingerprints(prints)).withColumnRenamed("id", "print")
    members = staged(prints.join(groups, "print", "left").withColumn("group_id", F.coalesce("group_id", "print")), "fingerprint-groups")
    smallest = members.groupBy("group_id").agg(F.min("least_id").alias("component_id"))
    component = members.join(smallest, "group_id").select("print", "component_id")
    return rows.join(component, "print").select("doc_id", "print", "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    groups = fingerprint_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
