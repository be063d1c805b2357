"""Operators on small hand-made tables, including odd rows."""

from __future__ import annotations

import math

import pytest

from factline.contracts import ORDER_CONTRACTS
from factline.errors import ContractError, GateError
from factline.functions import money_sum
from factline.operators.cleaning import (
    add_total_value,
    cast_numeric,
    drop_invalid_numeric,
    final_projection,
    normalize_states,
    status_filter,
)
from factline.operators.dedup import conflicting_keys, dedup_by_key, duplicate_rows
from factline.operators.quality import (
    check_non_empty,
    check_required_columns,
    drop_critical_nulls,
    non_empty_report,
    null_profile,
    validate_tables,
)
from factline.plans.audit import RunMetrics
from factline.plans.order_facts import order_facts


def test_status_filter_compares_the_whole_text_exactly(spark):
    odd = ["delivered", "DELIVERED", "delivered ", "undelivered", "delivered\n", "", None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(odd)], "n int, order_status string")
    assert [r.n for r in status_filter(df).collect()] == [0]
    assert sorted(r.n for r in status_filter(df, allowed=("undelivered", "")).collect()) == [3, 5]


def test_total_value_rounds_the_shortest_decimal_form_and_counts_null_as_zero(spark):
    df = spark.createDataFrame([(1.005, 0.0), (None, 7.25), (0.1, 0.2), (None, None)], "price double, freight_value double")
    assert [r.total_value for r in add_total_value(df).collect()] == [1.01, 7.25, 0.3, 0.0]


def test_states_are_upper_case_and_never_null(spark):
    df = spark.createDataFrame([("rJ",), (None,), ("é",)], "customer_state string")
    assert [r.customer_state for r in normalize_states(df).collect()] == ["RJ", "", "É"]


def test_cast_numeric_reads_exponents_and_refuses_other_notations(spark):
    df = spark.createDataFrame([("1.5e2", "-0"), ("1,5", "0x10"), ("1.5d", "+3."), ("inf", "nan")], "price string, freight_value string")
    first, comma, suffix, special = cast_numeric(df).collect()
    assert (first.price, first.freight_value) == (150.0, 0.0)
    assert (comma.price, comma.freight_value, suffix.price) == (None, None, None)
    assert special.price == float("inf") and special.freight_value != special.freight_value


def test_drop_invalid_numeric(spark):
    values = {"free": 0.0, "refund": -7.25, "endless": math.inf, "missing": None, "not a number": math.nan}
    pairs = [(p, f, values[p], values[f]) for p in values for f in values]
    df = spark.createDataFrame(pairs, "price_kind string, freight_kind string, price double, freight_value double")
    kept = {(r.price_kind, r.freight_kind) for r in drop_invalid_numeric(df).collect()}
    valid = ("free", "refund", "endless")
    assert kept == {(p, f) for p in valid for f in valid}


def test_required_columns_names_table_and_every_missing_column(spark):
    df = spark.createDataFrame([(1, 2)], "Seller int, extra int")
    check_required_columns(df, ["extra", "Seller"], "shops")
    with pytest.raises(ContractError, match="shops.*seller.*city"):
        check_required_columns(df, ["seller", "extra", "city"], "shops")


def test_drop_critical_nulls_looks_at_named_columns_only(spark):
    df = spark.createDataFrame([(1, "", None), (2, None, "x"), (3, "NULL", "y")], "n int, a string, b string")
    assert [r.n for r in drop_critical_nulls(df, ["a"]).collect()] == [1, 3]
    assert drop_critical_nulls(df, []).count() == 3


def test_null_profile_counts_each_column(spark):
    df = spark.createDataFrame([(None, None), (None, "x"), ("a", "")], "order_id string, price string")
    got = {r.column_name: r.null_count for r in null_profile(df, ["order_id", "price"], "t").collect()}
    assert got == {"order_id": 2, "price": 1}


def test_validate_tables_stops_at_first_failing_table(spark):
    customers = spark.createDataFrame([("c1", "x", "sp")], "customer_id string, customer_city string, customer_state string")
    orders = spark.createDataFrame([("o1",)], "order_id string")
    items = spark.createDataFrame([("o1",)], "order_id string")
    with pytest.raises(ContractError, match="order_headers"):
        validate_tables({"customers": customers, "order_headers": orders, "order_items": items}, ORDER_CONTRACTS)


def test_dedup_keeps_least_by_text_nulls_last_and_null_keys_group(spark):
    df = spark.createDataFrame(
        [("o1", 1, "11.00", "2.00"), ("o1", 1, "10.00", "2.00"), ("o1", 1, None, "1.00"),
         ("o2", None, "5.00", None), ("o2", None, "5.00", "1.00"), (None, 1, "9", "9"), (None, 1, "8", "8")],
        "order_id string, order_item_id bigint, price string, freight_value string")
    out = {(r.order_id, r.order_item_id): (r.price, r.freight_value)
           for r in dedup_by_key(df, ["order_id", "order_item_id"], ["price", "freight_value"]).collect()}
    assert out == {("o1", 1): ("10.00", "2.00"), ("o2", None): ("5.00", "1.00"), (None, 1): ("8", "8")}


def test_dedup_is_idempotent_and_ignores_partitioning(spark):
    rows = [(f"k{i % 7}", str(i % 5) if i % 11 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, v string")
    once = dedup_by_key(df, ["k"], ["v"])
    again = dedup_by_key(once, ["k"], ["v"])
    shuffled = dedup_by_key(df.repartition(13), ["k"], ["v"])
    assert sorted(once.collect()) == sorted(again.collect()) == sorted(shuffled.collect())


def test_duplicate_profiles(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "z"), (None, "q"), (None, "q")],
                               "k string, v string")
    assert duplicate_rows(df, ["k"], "t").first().duplicate_rows == 3
    r = conflicting_keys(df, ["k"], ["v"], "t").first()
    assert (r.duplicate_keys, r.conflicting_keys) == (2, 1)
    nulls = spark.createDataFrame([("a", None), ("a", None), ("b", None), ("b", "x")], "k string, v string")
    r = conflicting_keys(nulls, ["k"], ["v"], "t").first()
    assert (r.duplicate_keys, r.conflicting_keys) == (2, 1)  # NULL equals NULL and differs from a value


def test_non_empty_gate_names_each_empty_table(spark):
    tables = {"full": spark.range(2), "none": spark.range(0), "also none": spark.range(0)}
    check_non_empty(non_empty_report({"full": tables["full"]}))
    with pytest.raises(GateError, match="also none.*none"):
        check_non_empty(non_empty_report(tables))


def test_order_facts_keeps_items_of_delivered_orders_with_a_customer(spark):
    customers = spark.createDataFrame([("anna", "olinda", "pe")], "customer_id string, customer_city string, customer_state string")
    orders = spark.createDataFrame(
        [("a", "anna", "delivered", "2022-05-01"), ("b", "nobody", "delivered", "2022-05-01"), ("c", "anna", "invoiced", "2022-05-01")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string")
    items = spark.createDataFrame([(o, n, "3", "0.5") for o in "abcd" for n in (1, 2)], "order_id string, order_item_id bigint, price string, freight_value string")
    facts = order_facts(customers, orders, items)
    assert sorted((r.order_id, r.customer_state, r.total_value) for r in facts.collect()) == [("a", "PE", 3.5)] * 2
    assert facts.columns == list(final_projection(facts).columns)


def test_run_metrics_count_what_a_run_lost():
    m = RunMetrics("nightly", "r7")
    m.input_row_count = 8
    m.mark_success(6)
    assert (m.dropped_rows, m.drop_percentage, m.status, m.error) == (2, 25.0, "success", None)
    f = RunMetrics("nightly", "r8")
    f.input_row_count = 5
    f.mark_failure("no space left")
    assert (f.status, f.error, f.output_row_count, f.drop_percentage) == ("failed", "no space left", 0, 100.0)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_sum_counts_every_valid_price(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e40), ("b", 5.0), ("c", float("inf")), ("d", None)], "k string, v double")
        got = {r.k: r.total for r in df.groupBy("k").agg(money_sum("v").alias("total")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == {"a": 0.3, "b": 1e40, "c": float("inf"), "d": None}
