"""The comparison of sources against plain Python."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from factline.llm import source_divergence as sd


def plain_comparison(docs):
    """Rows for (text, lang, source), with exact arithmetic over every term."""
    counts, in_docs = {}, {}
    for text, lang, source in ((t or "", la or "", s or "") for t, la, s in docs):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        counts.setdefault((lang, source), Counter()).update(terms)
        in_docs.setdefault(lang, Counter()).update(set(terms))
    rows = []
    for lang, found in in_docs.items():
        common = [t for t, n in found.items() if n >= 30]
        own = {s: {t: c[t] for t in common} for (of, s), c in counts.items() if of == lang}
        everything = {t: sum(c[t] for c in own.values()) for t in common}

        def shares(c):
            return {t: 1 + 10**9 * (n + 5) // (sum(c.values()) + 5 * len(common)) for t, n in c.items()}

        p, q = {s: shares(c) for s, c in own.items()}, shares(everything)
        for s in own:
            others = sorted((-sum(abs(p[s][t] - p[o][t]) for t in common), o.encode()) for o in own if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in common if own[s][t] and p[s][t] > q[t])[:50]
            rows += [(lang, s, "pair", o.decode(), -v, n + 1) for n, (v, o) in enumerate(others)]
            rows += [(lang, s, "term", t.decode(), -v, n + 1) for n, (v, t) in enumerate(terms)]
    return rows


def made_up_documents():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("Straße", "été", "cat", "dog", "漢", "z") for b in "abcdefghijklmnop"]
    docs = [(" 12-".join(rng.choices(words[: 30 + 10 * (i % 4)], k=rng.randint(1, 60))), "en" if i % 7 else None, f"s{i % 4}") for i in range(400)]
    return docs + [(None, "en", "silent"), ("", "xx", "a"), ("rare words", "xx", None), ("alone", "yy", "b"), docs[0], docs[0]]


def test_comparison_equals_plain_python(spark, monkeypatch):
    docs = made_up_documents()
    table = spark.createDataFrame(docs, "text string, lang string, source string").withColumns({"term": F.lit(1), "n": F.lit("n")})
    monkeypatch.setattr(sd, "PART_ROWS", 40)  # several groups of terms
    assert Counter(map(tuple, sd.source_divergence(table).collect())) == Counter(plain_comparison(docs))
    assert sd.source_divergence(table.where("false")).count() == 0


def test_query(spark, tmp_path):
    docs = made_up_documents()
    spark.createDataFrame(docs, "text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sd.document_source_divergence(spark, str(tmp_path))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"] and dict(got.dtypes)["rank"] == "int"
    assert Counter(map(tuple, got.collect())) == Counter(plain_comparison(docs))


def test_joint_prices_over_blocks_of_sources():
    rng = np.random.default_rng(6)
    levels = rng.poisson(2, (300, 70))
    prices = levels * 10**7 + np.arange(70)
    want = np.abs(prices[:, :, None] - prices[:, None, :]).sum(axis=0)
    assert (sd.joint_prices(levels, prices) == want).all()
