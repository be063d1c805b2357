"""Streaming jobs on small hand-made files that arrive in turns, with a
restart from the checkpoint between turns."""

from __future__ import annotations

import math
import os
from datetime import datetime

from pyspark.sql import functions as F

from factline.contracts import CUSTOMERS, ORDER_HEADERS
from factline.plans.order_facts import clean_customers, clean_order_headers
from factline.streaming.fact_stream import read_current_facts, read_revenue_by_city, start_fact_stream
from factline.streaming.hourly import read_hourly_orders, start_hourly_orders
from factline.streaming.quarantine import read_quarantine, start_item_quarantine
from factline.streaming.snapshot_watch import start_snapshot_watch
from factline.streaming.upserts import read_upserted, start_customer_upsert, start_order_state_upsert, text_schema
from factline.sinks.runs import read_all_runs
from factline.sources.snapshots import land_snapshot

from test_edge_fixture import edge_tables

ITEM_SCHEMA = "order_id string, order_item_id bigint, price string, freight_value string"


def run_turns(spark, source, turns, schema, start):
    for i, rows in enumerate(turns):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/turn-{i:03d}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")
        start(stream).awaitTermination()


def test_fact_stream_replaces_and_removes_facts(spark, scratch_dir):
    customers, orders, _ = edge_tables(spark)
    turns = [
        [("o1", 1, "11.00", "2.00"), ("o3", 1, "-3.00", "1.00"), ("o2", 1, "5.00", "1.00")],
        [("o1", 1, "10.00", "2.00"), ("o2", 1, "", "1.00"), ("o1", 2, "10.00", "2.00")],
        [("o1", 1, "10.50", "2.00"), ("o5", 1, "1.00", "1.00")],
    ]
    run_turns(spark, f"{scratch_dir}/src", turns, ITEM_SCHEMA, lambda s: start_fact_stream(
        s, clean_order_headers(orders), clean_customers(customers), f"{scratch_dir}/facts",
        f"{scratch_dir}/ck", revenue_root=f"{scratch_dir}/rev"))
    facts = sorted((r.order_id, r.price, r.total_value) for r in read_current_facts(spark, f"{scratch_dir}/facts").collect())
    # o1/1: 10.00 replaced 11.00; o2/1: '' won the dedup and is invalid, so its fact is gone.
    assert facts == [("o1", 10.0, 12.0), ("o1", 10.0, 12.0), ("o3", -3.0, -2.0)]
    revenue = {r.customer_city: (r.order_count, r.total_revenue)
               for r in read_revenue_by_city(spark, f"{scratch_dir}/rev").collect()}
    assert revenue == {"alpha": (2, 24.0), None: (1, -2.0)}


def test_customer_upsert_is_order_independent(spark, scratch_dir):
    schema = "customer_id string, customer_city string, customer_state string"
    turns = [[("c1", "b", "x"), (None, "z", None)], [("c1", "a", None), ("c2", None, "sp")],
             [("c1", "a", "y"), (None, "y", "q"), ("c2", "m", None)]]
    run_turns(spark, f"{scratch_dir}/src", turns, schema,
              lambda s: start_customer_upsert(s, f"{scratch_dir}/state", f"{scratch_dir}/ck", compact_every=2))
    got = sorted(read_upserted(spark, f"{scratch_dir}/state", CUSTOMERS, text_schema(CUSTOMERS.columns, CUSTOMERS)).collect(), key=str)
    assert [tuple(r) for r in got] == sorted([("c1", "a", "y"), ("c2", "m", None), (None, "y", "q")], key=str)


def test_quarantine_reasons(spark, scratch_dir):
    turns = [[("o1", 1, "1.00", "1.00"), (None, 1, "1.00", "1.00"), ("o2", 1, None, "1.00")],
             [("o3", 1, "NaN", "1.00"), ("o4", 1, "2.00", "free"), ("o5", 1, "Infinity", "0.00")]]
    run_turns(spark, f"{scratch_dir}/src", turns, ITEM_SCHEMA, lambda s: start_item_quarantine(
        s, f"{scratch_dir}/ok", f"{scratch_dir}/bad", f"{scratch_dir}/ck"))
    got = sorted((r.order_id or "", r.reason) for r in read_quarantine(spark, f"{scratch_dir}/bad").collect())
    assert got == [("", "critical_null"), ("o2", "critical_null"), ("o3", "invalid_numeric"), ("o4", "invalid_numeric")]
    ok = spark.read.parquet(f"{scratch_dir}/ok").collect()
    assert sorted(r.order_id for r in ok) == ["o1", "o5"] and any(math.isinf(r.price) for r in ok)


def test_hourly_orders_drop_rows_beyond_the_lateness_limit(spark, scratch_dir):
    schema = "order_id string, customer_id string, order_status string, order_purchase_timestamp string"
    turns = [[("a", "c", "delivered", "2022-01-01 10:05:00"), ("b", "c", "delivered", "2022-01-01 10:30:00")],
             [("c", "c", "delivered", "2022-01-02 12:00:00"), ("a", "c", "delivered", "2022-01-01 10:05:00")],
             [("d", "c", "delivered", "2022-01-01 11:00:00"), ("e", "c", "canceled", "2022-01-02 12:10:00")]]
    run_turns(spark, f"{scratch_dir}/src", turns, schema, lambda s: start_hourly_orders(
        s, f"{scratch_dir}/hourly", f"{scratch_dir}/ck", lateness="2 hours", compact_every=2))
    got = {r.purchase_hour: r.order_count for r in read_hourly_orders(spark, f"{scratch_dir}/hourly").collect()}
    assert got == {datetime(2022, 1, 1, 10): 2, datetime(2022, 1, 2, 12): 1}


def test_snapshot_watch_runs_each_complete_snapshot_once(spark, scratch_dir):
    c, o, i = edge_tables(spark)
    t = {"customers": c, "order_headers": o, "order_items": i}
    base, runs, audit, ck = (f"{scratch_dir}/{n}" for n in ("in", "runs", "audit", "ck"))
    land_snapshot(spark, t, base, "20240101_000000")
    start_snapshot_watch(spark, base, runs, audit, ck).awaitTermination()
    land_snapshot(spark, t, base, "20240201_000000")
    start_snapshot_watch(spark, base, runs, audit, ck).awaitTermination()
    start_snapshot_watch(spark, base, runs, audit, ck).awaitTermination()
    counts = {r.run_id: r["count"] for r in read_all_runs(spark, runs).groupBy("run_id").count().collect()}
    assert counts == {"20240101_000000": 4, "20240201_000000": 4}
    assert spark.read.parquet(audit).count() == 2
    land_snapshot(spark, t | {"order_items": i.where("false")}, base, "20240301_000000")  # gives no facts, so it fails
    land_snapshot(spark, t, base, "20240401_000000")
    start_snapshot_watch(spark, base, runs, audit, ck).awaitTermination()
    assert sorted(r[0] for r in read_all_runs(spark, runs).select("run_id").distinct().collect())[2:] == ["20240401_000000"]


def test_fact_stream_with_compaction_matches_without(spark, scratch_dir):
    customers, orders, _ = edge_tables(spark)
    turns = [
        [("o1", 1, "11.00", "2.00"), ("o3", 1, "-3.00", "1.00")],
        [("o1", 1, "10.00", "2.00"), ("o2", 1, "0.10", "0.20")],
        [("o2", 1, "", "1.00"), ("o1", 2, "10.00", "2.00")],
        [("o1", 2, "10.00", "2.00"), ("o7", 1, "1.00", "1.00")],
        [("o1", 1, "9.00", "2.00")],
    ]
    results = []
    for every in (None, 2):
        root = f"{scratch_dir}/every-{every}"
        run_turns(spark, f"{root}/src", turns, ITEM_SCHEMA, lambda s, root=root, every=every: start_fact_stream(
            s, clean_order_headers(orders), clean_customers(customers), f"{root}/facts",
            f"{root}/ck", revenue_root=f"{root}/rev", compact_every=every))
        facts = sorted((tuple(r) for r in read_current_facts(spark, f"{root}/facts").collect()), key=repr)
        revenue = sorted((tuple(r) for r in read_revenue_by_city(spark, f"{root}/rev").collect()), key=repr)
        results.append((facts, revenue))
    assert results[0] == results[1]
    facts, revenue = results[1]
    # By text, "10.00" < "9.00": the last copy of o1/1 does not replace the survivor.
    assert sorted((f[0], f[6]) for f in facts) == [("o1", 10.0), ("o1", 10.0), ("o3", -3.0)]
    assert revenue == sorted([("alpha", 2, 24.0), (None, 1, -2.0)], key=repr)
    assert any(n.startswith("through=") for n in os.listdir(f"{scratch_dir}/every-2/facts/_state"))


def test_revenue_stream_keeps_its_keys_in_files(spark, scratch_dir):
    customers, orders, _ = edge_tables(spark)
    turns = [[("o1", 1, "11.00", "2.00"), ("o1", 2, "1.00", "2.00")], [("o1", 1, "10.00", "2.00")]]
    run_turns(spark, f"{scratch_dir}/src", turns, ITEM_SCHEMA, lambda s: start_fact_stream(
        s, clean_order_headers(orders), clean_customers(customers), f"{scratch_dir}/facts",
        f"{scratch_dir}/ck", revenue_root=f"{scratch_dir}/rev"))
    assert [tuple(r) for r in read_revenue_by_city(spark, f"{scratch_dir}/rev").collect()] == [("alpha", 2, 15.0)]
    assert not os.path.exists(f"{scratch_dir}/ck/state")


def test_fact_stream_takes_the_latest_order_columns(spark, scratch_dir):
    customers, orders, _ = edge_tables(spark)
    people = clean_customers(customers)
    turns = iter([people.withColumn("customer_city", F.lit("old")), people.withColumn("customer_city", F.lit("new"))])
    rows = [[("o1", 1, "10.00", "2.00"), ("o1", 2, "1.00", "2.00")], [("o1", 1, "11.00", "2.00")]]
    run_turns(spark, f"{scratch_dir}/src", rows, ITEM_SCHEMA, lambda s: start_fact_stream(
        s, clean_order_headers(orders), next(turns), f"{scratch_dir}/facts", f"{scratch_dir}/ck"))
    facts = read_current_facts(spark, f"{scratch_dir}/facts").select("customer_city", "price").collect()
    assert sorted(tuple(r) for r in facts) == [("new", 10.0), ("old", 1.0)]
    assert not os.path.exists(f"{scratch_dir}/ck/state")


def upserted(spark, scratch_dir, start, contract, schema, turns):
    run_turns(spark, f"{scratch_dir}/src", turns, schema, lambda s: start(s, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    assert not os.path.exists(f"{scratch_dir}/ck/state")
    return sorted(tuple(r) for r in read_upserted(spark, f"{scratch_dir}/out", contract, text_schema(contract.columns, contract)).collect())


def test_customer_upsert_keeps_its_keys_in_files(spark, scratch_dir):
    schema = "customer_id string, customer_city string, customer_state string"
    turns = [[("c1", "b", "x"), ("c1", "c", "x")], [("c1", "a", "y"), ("c2", "m", "z")]]
    assert upserted(spark, scratch_dir, start_customer_upsert, CUSTOMERS, schema, turns) == [("c1", "a", "y"), ("c2", "m", "z")]


def test_order_upsert_keeps_its_keys_in_files(spark, scratch_dir):
    schema = "order_id string, customer_id string, order_status string, order_purchase_timestamp string"
    turns = [[("o1", "c1", "shipped", "2022-01-01"), ("o2", None, "shipped", "2022-01-01")], [("o1", "c1", "delivered", "2022-01-01")]]
    assert upserted(spark, scratch_dir, start_order_state_upsert, ORDER_HEADERS, schema, turns) == [("o1", "c1", "delivered", "2022-01-01")]
