"""Column functions on hand-made values, including awkward text."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from factline.functions import money_sum, normalize_state, parse_double, parse_iso_timestamp, total_value
from factline.functions.text import path_name

NUMBERS = [
    ("10.5", 10.5), (" 10.5 ", 10.5), ("\t7\n", 7.0), ("1e2", 100.0), ("2.5E1", 25.0),
    ("-3", -3.0), ("+4.5", 4.5), (".5", 0.5), ("5.", 5.0), ("0", 0.0), ("-0.00", -0.0),
    ("1.5d", None), ("1.5f", None), ("0x1p3", None), ("1_000", None), ("N/A", None),
    ("10,20", None), ("", None), ("   ", None), ("free", None), ("-", None), ("R$ 12,00", None),
    ("1e", None), ("e1", None), (None, None),
    ("inf", math.inf), ("-inf", -math.inf), ("Infinity", math.inf), ("-Infinity", -math.inf),
    ("INF", math.inf), ("+Infinity", math.inf), ("iNfInItY", math.inf),
]


def test_parse_double(spark):
    df = spark.createDataFrame([(s,) for s, _ in NUMBERS], "s string")
    got = [r.d for r in df.select(parse_double("s").alias("d")).collect()]
    for (text, want), value in zip(NUMBERS, got):
        assert value == want, (text, value)


@pytest.mark.parametrize("text", ["nan", "NaN", "-nan", "+NaN", " NAN "])
def test_parse_double_nan_forms(spark, text):
    value = spark.createDataFrame([(text,)], "s string").select(parse_double("s")).first()[0]
    assert math.isnan(value)


TIMES = [
    ("2020-01-01 00:00:00", datetime(2020, 1, 1)),
    ("2020-01-01", datetime(2020, 1, 1)),
    ("  2022-03-04 11:12:13  ", datetime(2022, 3, 4, 11, 12, 13)),
    ("2022-06-01T10:15:00Z", datetime(2022, 6, 1, 10, 15)),
    ("2022-06-01T10:15:00.5Z", datetime(2022, 6, 1, 10, 15, 0, 500000)),
    ("2022-06-01T10:15:00+03:00", datetime(2022, 6, 1, 7, 15)),
    ("2022-06-01T10:15-0300", datetime(2022, 6, 1, 13, 15)),
    ("2022-06-01 10:15", datetime(2022, 6, 1, 10, 15)),
    ("2022-06-01T10:15Z", datetime(2022, 6, 1, 10, 15)),
    ("31/12/2022 10:00", None), ("2021-02-30 08:00:00", None), ("2022-13-45 25:61:00", None),
    ("0000-00-00 00:00:00", None), ("NULL", None), ("not-a-date", None), ("", None),
    ("2020", None), ("2020-01", None), ("2022-6-1", None), ("2022-06-01 10:15:00 UTC", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_parse_iso_timestamp_is_utc_whatever_the_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(s,) for s, _ in TIMES], "s string")
        got = [r.us for r in df.select(F.unix_micros(parse_iso_timestamp("s")).alias("us")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = datetime(1970, 1, 1)
    for (text, want), micros in zip(TIMES, got):
        expected = None if want is None else int((want - epoch).total_seconds() * 1_000_000)
        assert micros == expected, (text, micros)


def test_total_value_rounds_half_away_from_zero_on_the_decimal_form(spark):
    rows = [(1.0, 0.005), (2.675, 0.0), (0.1, 0.2), (-1.005, 0.0), (None, 5.0), (5.0, None),
            (None, None), (math.inf, 1.0), (math.nan, 1.0)]
    df = spark.createDataFrame(rows, "p double, f double")
    got = [r.t for r in df.select(total_value("p", "f").alias("t")).collect()]
    assert got[:7] == [1.01, 2.68, 0.3, -1.01, 5.0, 5.0, 0.0]
    assert got[7] == math.inf and math.isnan(got[8])


def test_money_sum_is_exact_and_keeps_infinities(spark):
    df = spark.createDataFrame([("a", 0.1)] * 10 + [("b", 1e8), ("b", 0.01), ("c", math.inf), ("c", 1.0),
                                ("d", math.inf), ("d", -math.inf)], "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(money_sum("v").alias("s")).collect()}
    assert got["a"] == 1.0 and got["b"] == 100000000.01 and got["c"] == math.inf
    assert math.isnan(got["d"])


def test_normalize_state(spark):
    rows = [("sp",), (" rj",), (None,), ("ß",), ("Mg ",), ("",)]
    df = spark.createDataFrame(rows, "s string")
    once = df.select(normalize_state("s").alias("s"))
    assert [r.s for r in once.collect()] == ["SP", " RJ", "", "SS", "MG ", ""]
    assert [r.s for r in once.select(normalize_state("s").alias("s")).collect()] == [r.s for r in once.collect()]


def test_path_names_are_cut_from_the_end(spark):
    uri = spark.createDataFrame([("file:/data/2024%2001/run+1/part-0.csv",), ("part-0.csv",)], "uri string")
    names = uri.select(path_name("uri"), path_name("uri", above=1), path_name("uri", above=2)).collect()
    assert tuple(names[0]) == ("part-0.csv", "run+1", "2024 01")
