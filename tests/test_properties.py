"""Property tests against brute-force Python versions of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from factline.functions import parse_double
from factline.operators.dedup import dedup_by_key

_NUMBER = re.compile(r"[ \t]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|nan|inf|infinity)[ \t]*",
                     re.IGNORECASE)


def python_number(text):
    if text is None or not _NUMBER.fullmatch(text):
        return None
    return float(text.strip())


number_texts = st.lists(
    st.one_of(st.none(), st.text(alphabet="0123456789.eE+- \tnaifNAIFty,dx_", max_size=9),
              st.sampled_from(["nan", "-NaN", "+inf", "-Infinity", "INFINITY", "1e5", "-.5", "5.", "1e400"])),
    min_size=150, max_size=150,
)


@settings(max_examples=6, deadline=None)
@given(number_texts)
def test_parse_double_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_double("s").alias("d")).collect()]
    for text, value in zip(texts, got):
        want = python_number(text)
        if want is None or value is None:
            assert value is None and want is None, (text, value, want)
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want, (text, value, want)


def python_least_per_key(rows):
    best = {}
    for key, a, b in rows:
        rank = (a is None, a or "", b is None, b or "")
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (key, a, b))
    return sorted((v for _, v in best.values()), key=repr)


table_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["k1", "k2", "k3", "é", "K1"])),
              st.one_of(st.none(), st.sampled_from(["", "a", "b", "ab", "B", "é", "10", "9"])),
              st.one_of(st.none(), st.sampled_from(["x", "y", ""]))),
    min_size=1, max_size=60,
)


@settings(max_examples=6, deadline=None)
@given(table_rows)
def test_dedup_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "k string, a string, b string")
    got = sorted((tuple(r) for r in dedup_by_key(df.repartition(3), ["k"], ["a", "b"]).collect()), key=repr)
    assert got == python_least_per_key(rows)
