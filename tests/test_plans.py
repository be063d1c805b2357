"""The physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from factline.plans import fact_queries as fq

from comparing import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_contract_columns_and_push_filters(spark):
    plan = plan_of(fq.order_facts(spark, f"{data_root()}/sf0.01"))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<order_id:string,order_item_id:bigint,price:string,freight_value:string>" in schemas
    assert "struct<order_id:string,customer_id:string,order_status:string,order_purchase_timestamp:string>" in schemas
    assert "struct<customer_id:string,customer_city:string,customer_state:string>" in schemas
    assert "PushedFilters: [IsNotNull(order_id)" in plan


def test_dedups_limit_each_group_before_the_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(fq.order_facts(spark, f"{data_root()}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("row_number(), 1, Partial") == 3
    assert plan.count("row_number(), 1, Final") == 3


def test_shuffles_move_no_value_that_can_be_computed_after_them(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(fq.order_facts(spark, f"{data_root()}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    facts, below = plan.split("\n", 1)
    assert "total_value" in facts and "total_value" not in below
    item_dedup = re.split(r"WindowGroupLimit \[order_id#\d+, order_item_id", below)[-1].split("FileScan")[0]
    assert "try_cast" not in item_dedup


def test_city_revenue_is_partially_aggregated_and_top_k(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(fq.top_cities(spark, f"{data_root()}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject(limit=10" in plan
    assert re.search(r"HashAggregate\(keys=\[customer_city#\d+\], functions=\[partial_count", plan)


def test_no_python_in_the_batch_queries(spark):
    folder = f"{data_root()}/sf0.01"
    for query in (fq.order_facts, fq.stage_counts, fq.monthly_revenue, fq.seller_revenue):
        plan = plan_of(query(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan
