"""Queries without exact SQL, checked against exact Spark computations."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from factline.plans import fact_queries as fq
from factline.plans import fact_sql as sql

from comparing import assert_same_rows, data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def test_approx_distinct_persons_within_five_percent(spark, folder):
    est = fq.approx_distinct_persons(spark, folder).first().approx_persons
    exact = spark.read.parquet(f"{folder}/customers.parquet").select(F.count_distinct("customer_unique_id")).first()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_orders_by_city_error_bounds(spark, folder):
    est = {r.customer_city: r.approx_orders for r in fq.approx_orders_by_city(spark, folder).collect()}
    facts = fq.order_facts(spark, folder)
    exact = {r.customer_city: r.n for r in facts.groupBy("customer_city").agg(F.count_distinct("order_id").alias("n")).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[c] - n) / n for c, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_bounds(spark, folder):
    rows = fq.approx_total_value_quantiles(spark, folder).orderBy("q").collect()
    values = sorted(r.total_value for r in fq.order_facts(spark, folder).select("total_value").collect())
    n = len(values)
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    assert all(a.value <= b.value for a, b in zip(rows, rows[1:]))
    for r in rows:
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_facts_preview_rows_come_from_the_facts(spark, folder):
    preview = Counter(tuple(r) for r in fq.facts_preview(spark, folder).collect())
    facts = Counter(tuple(r) for r in fq.order_facts(spark, folder).collect())
    assert sum(preview.values()) == min(10, sum(facts.values()))
    assert all(facts[row] >= k for row, k in preview.items())


@pytest.mark.parametrize("name", ["order_facts", "cast_numeric", "parse_timestamp", "stage_counts"])
def test_results_do_not_depend_on_ansi_mode(spark, name):
    folder = f"{data_root()}/odd"
    queries = {"order_facts": (fq.order_facts, sql.ORDER_FACTS_SQL),
               "cast_numeric": (fq.cast_numeric, sql.CAST_NUMERIC_SQL),
               "parse_timestamp": (fq.parse_timestamp, sql.PARSE_TIMESTAMP_SQL),
               "stage_counts": (fq.stage_counts, sql.STAGE_COUNTS_SQL)}
    query, reference = queries[name]
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(query(spark, folder), folder, reference)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
