"""Passages that occur more than once in a corpus, found with suffix trees split by prefix.

A passage of ``WINDOW`` words can only repeat where the ``PREFIX`` words at its anchor
repeat; the anchor is the run of least hash in it, so equal passages have equal anchors.
Anchors that occur once are dropped. The others, with the words of the passages that they
anchor, are split by the words at the anchor into groups that fit in memory. A prefix that
is too frequent for that is lengthened, first by the words after or before it, then to the
whole passage. In each group the suffixes are put in order, as the leaves of a suffix tree
are: two neighbours branch off where their words first differ, and where that is
``WINDOW`` words deep or deeper, both are repeated passages.

Equal texts take part once. A text that occurs again has no passage of its own anyway.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factline.llm.shared import staged, with_text
from factline.llm.words import codes, runs, words_of

WINDOW = 35
PREFIX = 8
REACH = WINDOW - PREFIX
"""Words by which a passage may start before its anchor."""

LONGER = REACH // 2 + 1
"""Words by which a frequent prefix is lengthened. Every passage has as many after its anchor's prefix or before it."""

GROUP_SUFFIXES = 10_000
"""Anchors with the words around them in a group of prefixes, about 5 MB when put in order."""


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of PREFIX words, anchor of the passage that starts at each word)."""
    hashes = runs(words, PREFIX)
    count = max(len(words) - WINDOW + 1, 0)
    best = np.arange(count)
    for step in range(1, REACH + 1):
        at = np.arange(step, count + step)
        best = np.where(hashes[at] < hashes[best], at, best)
    return hashes, best


def _anchor_rows(texts: pa.Array) -> pa.Array:
    found = []
    for text in texts:
        hashes, best = anchors(codes(words_of(text.as_py())))
        found.append(hashes[np.unique(best)].view(np.int64))
    return pa.array(found, pa.list_(pa.int64()))


def _surroundings(batches: Iterable[pa.RecordBatch], wanted_hashes: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Per anchor of ``wanted_hashes``, or else those in ``repeated``: its text and place, its hash, and the passages that it anchors.

    ``back`` is how many words before the anchor the first of ``n`` passages starts,
    ``words`` holds 8 bits of the code of each word that they cover, and ``checks`` a
    64-bit hash of each whole passage, which tells apart words that share those bits.
    """
    kinds = {"print": pa.binary(), "at": pa.int32(), "hash": pa.int64(), "back": pa.int32(), "n": pa.int32(), "words": pa.binary(), "checks": pa.binary()}
    for batch in batches:
        rows = []
        for row, (key, text) in enumerate(zip(batch.column("print"), batch.column("text"))):
            words, key = codes(words_of(text.as_py())), key.as_py()
            repeated = batch.column("repeated")[row].values.to_numpy(zero_copy_only=False) if wanted_hashes is None else wanted_hashes
            hashes, best = anchors(words)
            places, first, count = np.unique(best, return_index=True, return_counts=True)
            wanted = np.isin(hashes[places].view(np.int64), repeated)
            if not wanted.any():
                continue
            short, checks = words.astype(np.uint8), runs(words, WINDOW)
            for at, start, n in zip(places[wanted].tolist(), first[wanted].tolist(), count[wanted].tolist()):
                rows.append((key, at, int(hashes[at].view(np.int64)), at - start, n, short[start : start + n - 1 + WINDOW].tobytes(), checks[start : start + n].tobytes()))
        columns = list(zip(*rows)) or [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _repeats(group: pa.Table) -> pa.Table:
    """Per anchor of the group, a bit for each passage ``low`` to ``high`` words before it that occurs at least twice."""
    owner, backs, suffixes = [], [], []
    columns = (group.column(c).to_pylist() for c in ("back", "low", "high", "words", "checks"))
    for row, (back, low, high, words, checks) in enumerate(zip(*columns)):
        for b in range(high, low - 1, -1):
            at = back - b
            suffixes += words[at : at + WINDOW], checks[8 * at : 8 * at + 8]
            owner.append(row)
            backs.append(b)
    leaves = np.frombuffer(b"".join(suffixes), f"V{WINDOW + 8}")
    order = np.argsort(leaves, kind="stable")
    same = leaves[order][1:] == leaves[order][:-1]  # neighbours that branch off below the depth of a passage
    repeated = np.zeros(len(leaves), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    found = np.zeros(group.num_rows, np.int64)
    np.bitwise_or.at(found, np.array(owner)[repeated], 1 << np.array(backs)[repeated])
    return pa.table([group.column("print"), group.column("at"), pa.array(found)], ["print", "at", "passages"])


def _lengthened(suffixes: DataFrame) -> DataFrame:
    """Suffixes of frequent prefixes by longer ones: the words after the prefix for passages that reach far enough, those before it for the others."""
    far = REACH - LONGER  # a passage that starts so far before the anchor, or less, has LONGER words after the prefix
    after = F.struct(F.col("low"), F.least("high", F.lit(far)).alias("high"), F.substring("words", F.col("back") + 1, F.lit(PREFIX + LONGER)).alias("prefix"))
    before = F.struct(F.greatest("low", F.lit(far + 1)).alias("low"), F.col("high"), F.substring("words", F.col("back") - far, F.lit(PREFIX + far + 1)).alias("prefix"))
    halves = suffixes.withColumn("half", F.explode(F.array(after, before))).where("half.low <= half.high")
    return halves.withColumns({"hash": F.xxhash64("hash", "half.prefix"), "low": F.col("half.low"), "high": F.col("half.high")}).drop("half")


def _whole_passages(suffixes: DataFrame) -> DataFrame:
    """The same as ``_repeats`` where even longer prefixes are too frequent: each whole passage is its own prefix."""
    each = suffixes.select("print", "at", "back", "words", "checks", F.explode(F.sequence("low", "high")).alias("b"))
    at = F.col("back") - F.col("b")
    passage = F.md5(F.concat(F.substring("words", at + 1, F.lit(WINDOW)), F.substring("checks", 8 * at + 1, F.lit(8))))
    each = each.select("print", "at", "b", passage.alias("passage"))
    repeated = each.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("b"))
    return each.join(repeated, "passage").groupBy("print", "at").agg(F.bit_or(bit).alias("passages"))


def _grouped_repeats(suffixes: DataFrame, n_suffixes: int) -> DataFrame:
    """``_repeats`` of suffixes dealt by prefix into groups of about ``GROUP_SUFFIXES``."""
    part = F.pmod("hash", F.lit(n_suffixes // GROUP_SUFFIXES + 1))
    return suffixes.withColumn("part", part).groupBy("part").applyInArrow(_repeats, "print binary, at int, passages long").where("passages != 0")


def repeated_passages(texts: DataFrame) -> DataFrame:
    """(of_print, copies, found): how often each of ``texts`` (print, text) occurs, its anchors and a bit per repeated passage there.

    Rows with equal ``print`` have equal texts. Texts that occur once without repeated passages are left out.
    """
    anchor_lists = F.arrow_udf(_anchor_rows, "array<bigint>")
    listed = texts.select("print", anchor_lists("text").alias("hashes")).groupBy("print").agg(F.count("*").alias("copies"), F.first("hashes").alias("hashes"))
    listed = staged(listed, "anchors")
    each = listed.select("print", F.explode("hashes").alias("hash"))
    # staged, so that the joins below deal out its rows anew and Spark can split a very frequent anchor
    often = staged(each.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"), "repeated-anchors")
    is_usual = F.col("n") <= GROUP_SUFFIXES
    n_usual = often.agg(F.sum(F.when(is_usual, F.col("n")))).first()[0] or 0
    schema = "print binary, at int, hash long, back int, n int, words binary, checks binary"
    reach = {"low": F.col("back") - F.col("n") + 1, "high": F.col("back")}

    wanted = each.join(often.where(is_usual).select("hash"), "hash").groupBy("print").agg(F.collect_set("hash").alias("repeated"))
    once = texts.groupBy("print").agg(F.first("text").alias("text"))
    found = _grouped_repeats(once.join(wanted, "print").mapInArrow(_surroundings, schema).withColumns(reach), n_usual)

    # Each has more than GROUP_SUFFIXES anchors to itself, so these are few enough for every task to know them all, and
    # the texts need not be shuffled. Equal texts are found again here, and left with one set of rows before the shuffle.
    frequent = np.array([r.hash for r in often.where(~is_usual).select("hash").collect()], np.int64)
    if len(frequent):
        near = texts.mapInArrow(lambda batches: _surroundings(batches, frequent), schema).dropDuplicates(["print", "at"]).withColumns(reach)
        longer = staged(_lengthened(near), "longer-prefixes")
        still = longer.groupBy(F.col("hash").alias("frequent")).agg(F.count("*").alias("n_suffixes")).where(F.col("n_suffixes") > GROUP_SUFFIXES)
        is_frequent = F.col("hash") == F.col("frequent")
        found = found.union(_grouped_repeats(longer.join(still, is_frequent, "left_anti"), longer.count()))
        found = found.union(_whole_passages(longer.join(still, is_frequent, "left_semi")))
    found = found.groupBy("print", "at").agg(F.bit_or("passages").alias("passages"))
    lists = found.groupBy("print").agg(F.collect_list(F.struct("at", "passages")).alias("found"))
    return listed.where("copies > 1").select("print", "copies").join(lists, "print", "full_outer").withColumnRenamed("print", "of_print")


def kept_words(texts: pa.Array, copies: pa.Array, found: pa.Array) -> pa.Array:
    """Per text its number of words, and those outside of repeated passages joined by one space."""
    rows = []
    for text, n, passages in zip(texts, copies, found):
        words = words_of(text.as_py())
        edges = np.zeros(len(words) + 1, np.int64)
        for passage in passages.as_py() or ():
            for back in range(REACH + 1):
                if passage["passages"] >> back & 1:
                    edges[passage["at"] - back] += 1
                    edges[passage["at"] - back + WINDOW] -= 1
        if (n.as_py() or 1) > 1 and len(words) >= WINDOW:  # all of its passages occur in the other copies
            edges[0] += 1
        keep = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
        rows.append({"n_words": len(words), "n_kept": len(keep), "text": b" ".join(words[i] for i in keep).decode("utf-8")})
    return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_kept", pa.int64()), ("text", pa.string())]))


def _cut(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(text, row, kept): every row with the words it keeps."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.unhex(F.md5(text)).alias("print"), text.alias("text"), F.struct("*").alias("row"))
    keep = F.arrow_udf(kept_words, "n_words long, n_kept long, text string")
    found = repeated_passages(rows.select("print", "text"))
    return rows.join(found, F.col("print") == F.col("of_print"), "left").withColumn("kept", keep("text", "copies", "found"))


def without_repeated_passages(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the words covered by a passage of 35 words that also starts anywhere else.

    All rows and columns stay. Texts that lose words keep the others joined by one
    space, and ``n_chars`` is counted anew; other texts stay as they are, NULL as
    empty. Every row is a document, also where ids repeat or are NULL. An empty
    table stays empty.
    """
    cut = _cut(docs, text_col)
    text: Column = F.when(F.col("kept.n_kept") < F.col("kept.n_words"), F.col("kept.text")).otherwise(F.col("text"))
    return cut.select(*with_text(F.col("row"), docs.columns, text, text_col))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many of them repeated passages cover, and the digest of the others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return _cut(docs).select("row.doc_id", "kept.n_words", (F.col("kept.n_words") - F.col("kept.n_kept")).alias("n_removed"), F.sha2("kept.text", 256).alias("kept_sha256"))
