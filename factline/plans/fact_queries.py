"""Batch queries over a folder of raw order tables.

Each function takes a session and the folder holding ``customers``,
``order_headers`` and ``order_items`` as Parquet, and returns a lazy
DataFrame; nothing here collects data. They are the operators of the fact
build applied to the order tables, plus the analytics over the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factline.contracts import CUSTOMERS, ORDER_CONTRACTS, ORDER_HEADERS, ORDER_ITEMS
from factline.operators import analytics
from factline.operators.cleaning import (
    add_total_value,
    cast_numeric as cast_numeric_op,
    drop_invalid_numeric as drop_invalid_numeric_op,
    normalize_states,
    status_filter as status_filter_op,
)
from factline.operators.dedup import conflict_report, duplicate_report
from factline.operators.quality import (
    drop_critical_nulls as drop_critical_nulls_op,
    empty_output_report,
    min_input_report,
    non_empty_report,
    null_profiles,
    required_columns_report,
    validate_tables as validate_tables_op,
)
from factline.plans import reports
from factline.plans.order_facts import (
    FactBuild,
    build_order_facts,
    customer_stages,
    item_stages,
    order_stages,
)
from factline.functions import money_sum, parse_iso_timestamp
from factline.sources.tables import read_order_tables, read_table


def fact_build(spark: SparkSession, folder: str, carry=()) -> FactBuild:
    """Every stage of the fact build over the folder's raw tables."""
    t = read_order_tables(spark, folder)
    return build_order_facts(t["customers"], t["order_headers"], t["order_items"], carry=carry)


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """One fact row per surviving delivered item (identical rows stay)."""
    return fact_build(spark, folder).facts


# -- single operators on one raw table -------------------------------------

def status_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Order headers whose status is exactly 'delivered', all columns."""
    return status_filter_op(read_table(spark, folder, ORDER_HEADERS.name))


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every item row with price and freight cast to double (bad text NULL)."""
    return cast_numeric_op(read_table(spark, folder, ORDER_ITEMS.name))


def drop_invalid_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Cast item rows whose price and freight are valid numbers (not NULL, not NaN)."""
    return drop_invalid_numeric_op(cast_numeric(spark, folder))


def total_value(spark: SparkSession, folder: str) -> DataFrame:
    """Every item row with cast price and freight and their rounded total."""
    items = cast_numeric(spark, folder).select("order_id", "order_item_id", "price", "freight_value")
    return add_total_value(items)


def normalize_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with the state upper-cased, NULL as ''."""
    customers = read_table(spark, folder, CUSTOMERS.name)
    return normalize_states(customers.select("customer_id", "customer_city", "customer_state"))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every order header's id and parsed purchase time (bad text NULL)."""
    orders = read_table(spark, folder, ORDER_HEADERS.name)
    return orders.select("order_id", parse_iso_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp"))


def drop_critical_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows with both order_id and price present, all columns."""
    return drop_critical_nulls_op(read_table(spark, folder, ORDER_ITEMS.name), ORDER_ITEMS.critical)


# -- cleaning stages --------------------------------------------------------

def dedup_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """One raw item row per (order_id, order_item_id) among rows with order_id and price."""
    return item_stages(read_table(spark, folder, ORDER_ITEMS.name)).dedup


def dedup_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One raw header per order_id among rows with order_id and customer_id."""
    return order_stages(read_table(spark, folder, ORDER_HEADERS.name)).dedup


def dedup_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One raw customer row per customer_id (NULL ids one group)."""
    return customer_stages(read_table(spark, folder, CUSTOMERS.name)).dedup


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items after the critical-NULL drop, dedup, numeric cast and check, with total_value."""
    return item_stages(read_table(spark, folder, ORDER_ITEMS.name)).valid


def clean_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered order headers after the critical-NULL drop and dedup, purchase time parsed."""
    return order_stages(read_table(spark, folder, ORDER_HEADERS.name)).delivered


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One customer row per customer_id, state normalized."""
    return customer_stages(read_table(spark, folder, CUSTOMERS.name)).clean


def join_items_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned items with their cleaned delivered order."""
    return fact_build(spark, folder).joined_orders


def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Item-order rows with their cleaned customer (before the final projection)."""
    return fact_build(spark, folder).joined


def final_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The joined rows, built carrying extra item columns, projected to the nine fact columns."""
    build = fact_build(spark, folder, carry=("product_id", "seller_id", "shipping_limit_date"))
    return build.facts


# -- checks and gates -------------------------------------------------------

def _required() -> dict[str, tuple[str, ...]]:
    return {c.name: c.required for c in ORDER_CONTRACTS}


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and required column: whether the column is present."""
    return required_columns_report(spark, read_order_tables(spark, folder), _required())


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the critical columns of headers and items, before any drop."""
    t = read_order_tables(spark, folder)
    return null_profiles(
        {n: t[n] for n in (ORDER_HEADERS.name, ORDER_ITEMS.name)},
        {c.name: c.critical for c in ORDER_CONTRACTS},
    )


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: rows before and after the critical-NULL drop (after the column check)."""
    _, report = validate_tables_op(read_order_tables(spark, folder), ORDER_CONTRACTS)
    return report


def non_empty_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: raw row count and whether it is empty."""
    return non_empty_report(read_order_tables(spark, folder))


def min_input_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Total raw rows over the three tables against the minimum of 1."""
    return min_input_report(read_order_tables(spark, folder))


def empty_output_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and whether there is at least one."""
    return empty_output_report(order_facts(spark, folder))


# -- profiles ---------------------------------------------------------------

def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the key dedup removes per table, after the critical-NULL drop."""
    t = read_order_tables(spark, folder)
    kept = {c.name: drop_critical_nulls_op(t[c.name], c.critical) for c in ORDER_CONTRACTS}
    return duplicate_report(kept, ORDER_CONTRACTS)


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: keys seen more than once, and keys with conflicting values."""
    return conflict_report(read_order_tables(spark, folder), ORDER_CONTRACTS)


def invalid_numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Price and freight values that are NULL after the cast, on the deduplicated items."""
    return reports.invalid_numeric_profile(read_table(spark, folder, ORDER_ITEMS.name))


def status_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw header rows per status text, and whether the delivered filter keeps it."""
    return reports.status_profile(read_table(spark, folder, ORDER_HEADERS.name))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count after each stage of the fact build."""
    return reports.stage_counts(fact_build(spark, folder))


def drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed at each step of the fact build, per table and reason."""
    return reports.drop_reasons(fact_build(spark, folder))


def join_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Left, matched and unmatched rows at each of the two joins."""
    return reports.join_loss_report(fact_build(spark, folder))


def fact_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows, and those with a NULL time, an empty state or a NULL city."""
    return reports.fact_quality_counts(order_facts(spark, folder))


# -- analytics over the fact rows ------------------------------------------

def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten cities with the highest delivered revenue."""
    return analytics.top_cities(order_facts(spark, folder))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered item rows and revenue per city as stored."""
    return analytics.revenue_by(order_facts(spark, folder), "customer_city")


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered item rows and revenue per normalized state."""
    return analytics.revenue_by(order_facts(spark, folder), "customer_state")


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered items, distinct orders and revenue per UTC purchase month."""
    return analytics.monthly_revenue(order_facts(spark, folder))


def distinct_status(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct statuses among the fact rows."""
    return analytics.distinct_values(order_facts(spark, folder), "order_status")


def facts_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any ten fact rows."""
    return analytics.preview(order_facts(spark, folder), 10)


def approx_distinct_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct shoppers (customer_unique_id)."""
    customers = read_table(spark, folder, CUSTOMERS.name)
    return analytics.approx_distinct(customers, "customer_unique_id", "approx_persons")


def approx_orders_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct delivered orders per city."""
    return analytics.approx_distinct_by(order_facts(spark, folder), "customer_city", "order_id", "approx_orders")


def approx_total_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total_value."""
    return analytics.approx_quantiles(order_facts(spark, folder), "total_value", (0.5, 0.9, 0.99))


def seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: delivered item rows, distinct orders and exact revenue.

    The seller is carried through the fact build with the item; one seller
    holding a large share of the items is aggregated partially on every
    partition before the shuffle, so it never lands whole in one task.
    """
    joined = fact_build(spark, folder, carry=("seller_id",)).joined
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("total_value").alias("total_revenue"),
    )


_DELIVERY_DATES = ("order_delivered_customer_date", "order_estimated_delivery_date")


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state: delivered orders, orders delivered after the promised
    day, and the mean days from purchase to delivery.

    Orders are cleaned as in the fact build, carrying their delivery dates
    (which also extend the dedup tie-break, so a copy with a delivery time
    wins over one without). Days are UTC calendar days; the mean is taken
    over orders with both times, from an exact sum of microseconds.
    """
    orders = order_stages(read_table(spark, folder, ORDER_HEADERS.name), carry=_DELIVERY_DATES).delivered
    orders = orders.withColumns({c: parse_iso_timestamp(c) for c in _DELIVERY_DATES})
    customers = customer_stages(read_table(spark, folder, CUSTOMERS.name)).clean
    joined = orders.join(customers, "customer_id", "inner")

    def day(c: str):
        return F.floor(F.unix_micros(c) / F.lit(86_400_000_000))

    delivered, promised = _DELIVERY_DATES
    duration = F.unix_micros(delivered) - F.unix_micros("order_purchase_timestamp")
    mean = F.sum(duration.cast("decimal(20,0)")) / F.nullif(F.count(duration), F.lit(0))
    return joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(day(delivered) > day(promised)).alias("late_orders"),
        F.round(mean.cast("double") / F.lit(86_400_000_000), 2).alias("avg_delivery_days"),
    )

