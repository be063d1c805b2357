"""How far the word use of each source is from that of the other sources in its language.

Every source, and every language as a whole, gives each common term of the language a
smoothed share of its words. Two sources are compared by the sum of the differences of
these shares over all terms. A share depends on nothing but how often the term occurs in
the source, its level, so it is enough to know how many terms have level a in one source
and level b in the other. That joint table is a matrix product: with a row per term and
an indicator column per source and level, the matrix times its transpose holds the joint
tables of all pairs of sources at once. The product is taken block by block over terms and
over columns, and every block is priced by itself, because prices add up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factline.llm.shared import staged

LEAST_DOCUMENTS = 30
"""Documents of a language that a term must occur in."""

TOP_TERMS = 50
UNIT = 1_000_000_000
"""Shares are whole numbers of this part of one."""

PRIOR = 5
"""Occurrences added to those of every term."""

TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
"""Lower case for A-Z, a space for every other ASCII character that is no letter."""

BATCH_TERMS = 300_000
"""Distinct terms counted before they are passed on."""

PART_ROWS = 200_000
"""Rows (a term in a source) of one group of terms."""

BLOCK_TERMS, BLOCK_SOURCES = 128, 32


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters and non-ASCII characters in UTF-8, only A-Z lower-cased; NULL has none."""
    return (text or "").encode("utf-8").translate(TERM_BYTES).split()


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs): occurrences and documents; a NULL term stands for the group itself."""

    def rows(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (found, docs) in groups.items():
            size = len(found) + 1
            terms = pa.array([None, *found], pa.binary()).cast(pa.string())
            numbers = [pa.array([0, *map(c.__getitem__, found)], pa.int64()) for c in (found, docs)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * size), pa.array([source] * size), terms, *numbers], ["lang", "source", "term", "n", "docs"])

    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            found, docs = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            size -= len(found)
            terms = terms_of(text.as_py())
            found.update(terms)
            docs.update(set(terms))
            size += len(found)
            if size > BATCH_TERMS:
                yield from rows(groups)
                groups, size = {}, 0
    yield from rows(groups)


def joint_prices(levels: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Sum of price differences over all terms for every pair of sources.

    ``levels`` and ``prices`` have a row per term and a column per source; the price
    depends on the source and the level only. All results are exact whole numbers.
    """
    n_terms, n_sources = levels.shape
    total = np.zeros((n_sources, n_sources), np.int64)
    span = levels.max(initial=0) + 1
    order = np.argsort(levels.sum(axis=1), kind="stable")  # terms of similar frequency share levels, so blocks have few columns
    for at in range(0, n_terms, BLOCK_TERMS):
        some = order[at : at + BLOCK_TERMS]
        blocks = []
        for left in range(0, n_sources, BLOCK_SOURCES):
            source = np.arange(left, min(left + BLOCK_SOURCES, n_sources))
            value = levels[np.ix_(some, source)]
            keys, first, column = np.unique((source * span + value).ravel(), return_index=True, return_inverse=True)
            one_hot = np.zeros((len(some), len(keys)), np.float32)
            one_hot[np.repeat(np.arange(len(some)), len(source)), column] = 1
            blocks.append((keys // span, prices[np.ix_(some, source)].ravel()[first], one_hot))
        for a, price_a, x in blocks:
            for b, price_b, y in blocks:
                joint = x.T @ y  # counts up to BLOCK_TERMS, exact in 32 bits
                i, j = np.nonzero(joint)
                value = joint[i, j] * np.abs(price_a[i] - price_b[j]).astype(float)
                total += np.bincount(a[i] * n_sources + b[j], value, n_sources**2).astype(np.int64).reshape(n_sources, n_sources)
    return total


def _compared(group: pa.Table) -> pa.Table:
    """(lang, source, item, value) of every pair of sources, over the terms of this group."""
    lang, sources, terms = group.column("lang")[0], group.column("source").to_numpy(), group.column("term")
    n, p = group.column("n").to_numpy(), group.column("p").to_numpy()
    whole = terms.is_null().to_numpy()
    names, source = np.unique(sources, return_inverse=True)
    coded = terms.combine_chunks().dictionary_encode()
    term = np.where(whole, 0, coded.indices.fill_null(0).to_numpy())
    levels = np.zeros((len(coded.dictionary), len(names)), np.int64)
    absent = np.zeros(len(names), np.int64)
    absent[source[whole]] = p[whole]
    prices = np.tile(absent, (len(levels), 1))
    levels[term[~whole], source[~whole]] = n[~whole]
    prices[term[~whole], source[~whole]] = p[~whole]
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table([pa.repeat(lang, len(i)), pa.array(names[i], pa.string()), pa.array(names[j], pa.string()), pa.array(joint_prices(levels, prices)[i, j])], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """lang, source, part, item, value, rank of every (language, source) group of ``docs``.

    Part ``pair`` compares a source with each other source of its language: ``value`` is
    the sum over the language's common terms of the difference of their shares. Part
    ``term`` lists up to 50 terms that the source uses more than its language does.
    Larger values rank first, ties by item. A term is common if 30 documents of the
    language have it; shares are smoothed and in billionths, all arithmetic is exact.

    NULL text, language and source count as empty. Every row is a document, also where
    rows repeat. Groups without terms are compared like any other; a language without
    common terms gives pairs of value 0, one with a single source no pairs. An empty
    table gives an empty result.
    """
    text = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counted = text.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # Dealt out by term, the rows need no further shuffle to sum up each source and then the language.
    counts = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_lang = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"lang_n": F.sum("n").over(of_lang), "docs": F.sum("docs").over(of_lang)})
    counts = staged(counts.where((F.col("docs") >= LEAST_DOCUMENTS) | F.col("term").isNull()).drop("docs"), "common-terms")
    groups, kept = counts.where("term IS NULL").select("lang", "source"), counts.where("term IS NOT NULL")

    def share(n: str, total: str) -> F.Column:
        return F.expr(f"1 + (CAST({UNIT} AS DECIMAL(10, 0)) * ({n} + {PRIOR})) DIV ({total} + {PRIOR} * terms)")

    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    groups = staged(groups, "source-totals")
    priced = kept.join(groups, ["lang", "source"]).withColumn("p", share("n", "total"))

    parts = kept.count() // PART_ROWS + 1
    share_of_none = F.when(F.col("terms") > 0, share("0", "total")).otherwise(F.lit(0).cast("long"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    absent = groups.select("lang", every_part.alias("part"), "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), share_of_none.alias("p"))
    levels = priced.select("lang", F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part"), "source", "term", "n", "p").union(absent)
    pairs = levels.groupBy("lang", "part").applyInArrow(_compared, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    more = priced.withColumn("value", F.col("p") - share("lang_n", "lang_total")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    top = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", F.row_number().over(order)).union(top)


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The sources of the documents compared with each other and with their language."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
