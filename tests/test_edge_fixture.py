"""The whole fact build on a small hand-made data set with every awkward case."""

from __future__ import annotations

from datetime import datetime

from factline.operators.analytics import top_cities
from factline.plans.order_facts import build_order_facts
from factline.plans.reports import drop_reasons, stage_counts

T = "2020-01-01 00:00:00"
T0 = datetime(2020, 1, 1)


def edge_tables(spark):
    customers = spark.createDataFrame(
        [("c1", "alpha", "sp"), ("c1", "alpha", "sp"), ("c2", "beta", None), ("c3", None, " rj")],
        "customer_id string, customer_city string, customer_state string")
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", T), ("o1", "c1", "delivered", T), ("o2", "c2", "delivered", "bad"),
         ("o3", "c3", "delivered", T), ("o4", "c1", "Delivered", T), ("o5", "c9", "delivered", T),
         ("o6", None, "delivered", T), ("o7", "c1", "cancelled", T), ("o7", "c1", "delivered", T)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string")
    items = spark.createDataFrame(
        [("o1", 1, "10.00", "2.00"), ("o1", 1, "11.00", "2.00"), ("o1", 2, "10.00", "2.00"),
         ("o2", 1, "0.10", "0.20"), ("o2", 2, "N/A", "1.00"), ("o2", 3, "5.00", None),
         ("o2", 4, "NaN", "1.00"), ("o3", 1, "-3.00", "1.00"), ("o3", 2, None, "1.00"),
         (None, 1, "1.00", "1.00"), ("o4", 1, "1.00", "1.00"), ("o5", 1, "1.00", "1.00"),
         ("o6", 1, "1.00", "1.00"), ("o7", 1, "1.00", "1.00")],
        "order_id string, order_item_id bigint, price string, freight_value string")
    return customers, orders, items


def test_edge_fixture_facts(spark):
    build = build_order_facts(*edge_tables(spark))
    got = sorted(tuple(r) for r in build.facts.collect())
    assert got == sorted([
        ("o1", "c1", "alpha", "SP", "delivered", T0, 10.0, 2.0, 12.0),
        ("o1", "c1", "alpha", "SP", "delivered", T0, 10.0, 2.0, 12.0),
        ("o2", "c2", "beta", "", "delivered", None, 0.1, 0.2, 0.3),
        ("o3", "c3", None, " RJ", "delivered", T0, -3.0, 1.0, -2.0),
    ], key=str)
    top = {r.customer_city: (r.order_count, r.total_revenue) for r in top_cities(build.facts).collect()}
    assert top == {"alpha": (2, 24.0), "beta": (1, 0.3), None: (1, -2.0)}


def test_edge_fixture_stage_counts_and_reasons(spark):
    build = build_order_facts(*edge_tables(spark))
    counts = {r.stage: r.row_count for r in stage_counts(build).collect()}
    assert counts == {
        "customers_raw": 4, "customers_dedup": 3, "orders_raw": 9, "orders_not_null": 8,
        "orders_dedup": 6, "orders_delivered": 4, "items_raw": 14, "items_not_null": 12,
        "items_dedup": 11, "items_valid_numeric": 8, "joined_orders": 5, "output": 4,
    }
    reasons = {(r.table_name, r.reason): r.removed_rows for r in drop_reasons(build).collect()}
    assert reasons[("order_items", "invalid_numeric")] == 3
    assert reasons[("facts", "no_customer")] == 1
    item_losses = sum(v for (t, _), v in reasons.items() if t == "order_items")
    assert counts["items_raw"] - item_losses - reasons[("facts", "no_customer")] == counts["output"]


def test_building_the_facts_runs_no_spark_job(spark):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build-only", "lazy build")
    try:
        customers, orders, items = edge_tables(spark)
        build_order_facts(customers, orders, items)
        stage_counts(build_order_facts(customers, orders, items))
        assert list(tracker.getJobIdsForGroup("build-only")) == []
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_joins_never_add_rows(spark):
    build = build_order_facts(*edge_tables(spark))
    assert build.joined_orders.count() <= build.items.valid.count()
    assert build.joined.count() <= build.joined_orders.count()
