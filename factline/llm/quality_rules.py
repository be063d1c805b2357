"""Quality rules on texts, judged together with the record of the host they come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factline.llm.shared import WHITE_SPACE, bind, staged

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_RATE = 0.5
"""A host whose expected share of failing documents is above this is not trusted."""

SOFT_RULES = {
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "dup_lines": "n_lines > 0 AND 10 * n_dup_lines > 3 * n_lines",
}
"""Signs of poor text that alone don't reject a document."""


def _window_hashes(words: Column) -> Column:
    """The 64-bit hash of each three-word window, in order."""
    n = F.greatest(F.size(words) - 2, F.lit(0))
    return F.transform(F.slice(words, 1, n), lambda a, i: F.xxhash64(a, F.get(words, i + 1), F.get(words, i + 2)))


def _position_keys(hashes: Column, bits: Column) -> Column:
    """The sorted hashes, the lowest ``bits`` bits of each replaced by its position."""
    high = lambda h: F.call_function("shiftleft", F.call_function("shiftright", h, bits), bits)
    return F.sort_array(F.transform(hashes, lambda h, i: high(h).bitwiseOR(i.cast("long"))))


def _repeated_positions(keys: Column, bits: Column) -> Column:
    """Positions of the windows whose hash occurs at least twice; ``keys`` are sorted, so that equal windows are neighbours."""
    n = F.greatest(F.size(keys) - 1, F.lit(0))
    same = lambda a, b: F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    pairs = F.zip_with(F.slice(keys, 1, n), F.slice(keys, 2, n), lambda a, b: F.when(same(a, b), F.array(a.bitwiseAND(mask), b.bitwiseAND(mask))))
    return F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))


def _covered(at: Column) -> Column:
    """Words covered by three-word windows at the sorted positions ``at``: three each, less what the next one covers."""
    n = F.size(at) - 1
    gaps = lambda: F.zip_with(F.slice(at, 1, n), F.slice(at, 2, n), lambda a, b: F.least(b - a, F.lit(3).cast("long")))
    return F.when(n < 0, F.lit(0).cast("long")).otherwise(F.aggregate(gaps(), F.lit(3).cast("long"), lambda total, gap: total + gap))


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host: Column | None = None) -> DataFrame:
    """Per row: doc_id, host, the counts of ``COUNTS`` and n_lines, over the whole text.

    Words are runs of anything but ASCII white space; NULL text has none.
    Repeated three-word windows are found within the row, by sorting their
    64-bit keys where some hash occurs twice, so nothing is shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.lit(None).cast("string") if host is None else host).alias("host"), text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    bits = F.length(F.bin(F.size("words")))
    long = lambda c: c.cast("long")
    return (
        rows.withColumn("words", F.filter(F.split("text", WHITE_SPACE), lambda w: w != ""))
        .withColumn("lines", lines)
        .select(
            "doc_id",
            "host",
            long(F.size("words")).alias("n_words"),
            long(F.char_length(F.array_join("words", ""))).alias("word_chars"),
            long(F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
            long(F.size("lines")).alias("n_lines"),
            long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            bits.alias("bits"),
            _window_hashes(F.col("words")).alias("hashes"),
        )
        .withColumn("keys", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), _position_keys(F.col("hashes"), F.col("bits"))).otherwise(F.array().cast("array<bigint>")))
        .withColumn("at", F.sort_array(_repeated_positions(F.col("keys"), F.col("bits"))))
        .withColumn("n_repeat_words", _covered(F.col("at")))
        .select("doc_id", "host", *COUNTS, "n_lines")
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Per host: n_docs, n_failed and fail_rate, its failure rate shrunk towards that of all hosts.

    ``judged`` has host and failed. The rate is the mean of the beta posterior;
    the prior's mean and weight come from the first two moments of the hosts'
    own rates (empirical Bayes), so a host of few documents is judged mostly by
    what is usual. Documents without a host form one host. One row of sums over
    the hosts is all that reaches the driver.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    m = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("var"), F.avg(1 / F.col("n_docs")).alias("noise")).first()
    mean = min(max(m["mean"] or 0.0, 1e-6), 1 - 1e-6)
    spread = mean * (1 - mean)
    between = max(m["var"] - spread * (m["noise"] or 0.0), spread * 1e-3)  # without what chance alone adds
    weight = max(spread / between - 1, 1.0)
    return hosts.withColumn("fail_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Per row: doc_id, the counts of ``COUNTS``, base_failed, kept, host, host_fail_rate.

    A document fails the base rules with fewer than 50 words, or when over half
    of its words lie in repeated three-word windows; it is then not kept. Any
    other document is kept unless both it and its host do badly: it shows a sign
    of ``SOFT_RULES``, and over half of its host's documents are expected to fail
    some rule. Clean documents thus stay, whatever their host.

    NULL text counts as empty and fails; documents with NULL host share one;
    repeated rows are judged and returned each; an empty table gives an empty
    result.
    """
    soft = F.expr(" OR ".join(f"({r})" for r in SOFT_RULES.values()))
    counted = text_counts(docs, id_col, text_col, F.col(host_col))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = staged(counted.withColumn("base_failed", base).withColumn("failed", base | soft), "quality-counts")
    hosts = host_rates(judged).select(F.col("host").alias("of_host"), F.col("fail_rate").alias("host_fail_rate"))
    kept = ~F.col("base_failed") & ~(F.col("failed") & (F.col("host_fail_rate") > MAX_HOST_RATE))
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "host", "host_fail_rate")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and the verdict of the quality rules."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
