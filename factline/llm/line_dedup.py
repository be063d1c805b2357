"""Lines that repeat an earlier line of the corpus, up to a few edits.

Longer lines may differ by more edits, one per ``CHARS_PER_EDIT`` characters. If k edits
are allowed, a line has k + 1 segments, the first half placed from its start and the
others from its end. One of them stands unchanged in a near line, with exactly as many edits
between it and that end as there are segments, so it has moved by no more than that.
Segments are looked up by their hash at these few places. Lines that share one are compared
by length, by how often some letters occur, and last by edit distance, until an earlier line
is found that is near.

Only hashes of lines and segments are shuffled. The text is read again for lines that
share a segment with another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factline.llm.shared import bind, numbered, staged, with_text

MAX_EDITS = 4
CHARS_PER_EDIT = 20
MIN_CHARS = CHARS_PER_EDIT
"""Shorter lines are only compared for equality: a single edit can make them another word."""

LETTERS = " etaoinsrl"
"""An edit changes the counts of at most two of them by one."""


def allowed_edits(length: Column) -> Column:
    """Edits by which a line may differ from another one of ``length`` characters or more."""
    return F.least(F.floor(length / CHARS_PER_EDIT), F.lit(MAX_EDITS)).cast("int")


def _sizes(length: Column) -> Column:
    """The size classes of a line, by their least length: its own, and the one below if shorter lines there may be near.

    Classes start at each further edit, then at each doubling, so that segments grow with the lines.
    """
    most = MAX_EDITS * CHARS_PER_EDIT
    doubled = F.lit(most) * F.pow(F.lit(2), F.length(F.bin(F.floor(length / most))) - 1)
    own = F.when(length < most, F.floor(length / CHARS_PER_EDIT) * CHARS_PER_EDIT).otherwise(doubled).cast("int")
    below = lambda size: F.when(size <= most, size - CHARS_PER_EDIT).otherwise(size / 2).cast("int")
    return bind(own, lambda size: F.when((length < size + MAX_EDITS) & (size > MIN_CHARS), F.array(size, below(size))).otherwise(F.array(size)))


def segments(lines: DataFrame, moved: bool) -> DataFrame:
    """(key, id) of the segments of ``lines`` (id, line), with ``moved`` also of what stands where edits may have moved them to."""
    edits = allowed_edits(F.col("size"))
    width = F.floor(F.col("size") / (edits + 1)).cast("int")
    half = F.floor(edits / 2)
    keys = []
    for i in range(MAX_EDITS // 2 + 1):
        for shift in range(-i, i + 1) if moved else [0]:
            for side, start, held in (("start", width * i, half >= i), ("end", F.col("length") - width * (i + 1), edits - half > i)):
                keys.append(F.when(held, F.xxhash64("size", F.lit(i), F.lit(side), F.substring("line", start + shift + 1, width))))
    sized = lines.withColumn("length", F.char_length("line")).select("id", "line", "length", F.explode(_sizes(F.col("length"))).alias("size"))
    return sized.select(F.explode(F.array(*keys)).alias("key"), "id").where("key IS NOT NULL")


def within_edits(left: Column, right: Column, edits: int | Column) -> Column:
    """Whether the edit distance of two strings is at most ``edits``, which is at most ``MAX_EDITS``."""
    return F.levenshtein(left, right, MAX_EDITS).between(0, edits)


def _edited(lines: DataFrame) -> DataFrame:
    """(hash) of the ``lines`` (place, hash, line) that are near an earlier one of another text."""
    lines = lines.where(F.char_length("line") >= MIN_CHARS).withColumn("id", F.xxhash64("line"))
    index = segments(lines, moved=False)
    ends = index.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
    shared = segments(lines, moved=True).join(ends, "key").where("id != least OR id != greatest")
    looked = staged(shared.select("key", "id").distinct(), "shared-segments")
    index = staged(index.join(looked.select("key").distinct(), "key", "left_semi").distinct(), "segments-found")

    ids = looked.select("id").union(index.select("id")).distinct()
    counts = F.array(*(F.length("line") - F.length(F.replace("line", F.lit(c), F.lit(""))) for c in LETTERS))
    texts = lines.join(ids, "id", "left_semi").groupBy("id", "hash").agg(F.min("place").alias("place"), F.first("line").alias("line"))
    texts = staged(texts.withColumns({"length": F.char_length("line"), "counts": counts}), "lines-to-compare")
    late, early = looked.join(texts, "id").alias("b"), index.join(texts, "id").alias("a")
    edits = allowed_edits(F.least("a.length", "b.length"))
    apart = sum((F.abs(F.col("a.counts")[i] - F.col("b.counts")[i]) for i in range(len(LETTERS))), F.lit(0))
    near = (F.abs(F.col("a.length") - F.col("b.length")) <= edits) & (apart <= 2 * edits) & within_edits(F.col("a.line"), F.col("b.line"), edits)
    return late.join(early, (F.col("a.key") == F.col("b.key")) & (F.col("a.place") < F.col("b.place")) & near, "left_semi").select("hash").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, lines): per document (doc_id, text) that has any, the numbers of its repeated lines, from 0.

    A line is repeated if an earlier one, by doc_id and then by place, has the same
    text or is within one edit of it per 20 characters of the shorter one, at most
    four. Lines without a word are never repeated.
    """
    split = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("n", "line")).where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
    split = split.select(F.struct("doc_id", "n").alias("place"), F.unhex(F.md5("line")).alias("hash"), "line")
    edited = _edited(split).withColumn("edited", F.lit(True))

    firsts = split.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    dropping = firsts.join(edited, "hash", "left").where("n > 1 OR edited").select("hash", "first", F.coalesce("edited", F.lit(False)).alias("edited"))
    lines = split.select("place", "hash").join(dropping, "hash").where("edited OR place != first")
    return lines.groupBy("place.doc_id").agg(F.sort_array(F.collect_set("place.n")).alias("lines"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` names; all rows and columns stay, ``n_chars`` is counted anew.

    A text of repeated lines only becomes empty, a NULL text too. Every row is a
    document, also where ids repeat or are NULL. An empty table stays empty.
    """
    rows = numbered(docs, id_col, text_col)
    dropped = repeated_lines(rows.select("doc_id", "text")).withColumnRenamed("doc_id", "of_doc")
    kept = bind(F.split("text", "\n"), lambda lines: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lines"), lambda n: F.get(lines, n)), "\n"))
    joined = rows.join(dropped, F.col("doc_id") == F.col("of_doc"), "left").withColumn("new", F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept))
    return joined.select(*with_text(F.col("row"), docs.columns, F.col("new"), text_col))


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of repeated lines and their places."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.coalesce("lines", F.array().cast("array<int>"))
    return docs.select("doc_id").join(repeated_lines(docs), "doc_id", "left").select("doc_id", F.size(lines).cast("long").alias("n_repeated"), lines.alias("repeated_lines"))
