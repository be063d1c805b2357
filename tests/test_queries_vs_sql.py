"""Every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from factline.plans import fact_queries as fq
from factline.plans import fact_sql as sql

from comparing import assert_same_rows, data_root

CASES = {
    "order_facts": (fq.order_facts, sql.ORDER_FACTS_SQL),
    "top_cities": (fq.top_cities, sql.TOP_CITIES_SQL),
    "revenue_by_city": (fq.revenue_by_city, sql.REVENUE_BY_CITY_SQL),
    "revenue_by_state": (fq.revenue_by_state, sql.REVENUE_BY_STATE_SQL),
    "monthly_revenue": (fq.monthly_revenue, sql.MONTHLY_REVENUE_SQL),
    "distinct_status": (fq.distinct_status, sql.DISTINCT_STATUS_SQL),
    "fact_quality_counts": (fq.fact_quality_counts, sql.FACT_QUALITY_COUNTS_SQL),
    "status_filter": (fq.status_filter, sql.STATUS_FILTER_SQL),
    "cast_numeric": (fq.cast_numeric, sql.CAST_NUMERIC_SQL),
    "drop_invalid_numeric": (fq.drop_invalid_numeric, sql.DROP_INVALID_NUMERIC_SQL),
    "total_value": (fq.total_value, sql.TOTAL_VALUE_SQL),
    "normalize_state": (fq.normalize_state, sql.NORMALIZE_STATE_SQL),
    "parse_timestamp": (fq.parse_timestamp, sql.PARSE_TIMESTAMP_SQL),
    "drop_critical_nulls": (fq.drop_critical_nulls, sql.DROP_CRITICAL_NULLS_SQL),
    "dedup_order_items": (fq.dedup_order_items, sql.DEDUP_ORDER_ITEMS_SQL),
    "dedup_order_headers": (fq.dedup_order_headers, sql.DEDUP_ORDER_HEADERS_SQL),
    "dedup_customers": (fq.dedup_customers, sql.DEDUP_CUSTOMERS_SQL),
    "clean_order_items": (fq.clean_order_items, sql.CLEAN_ORDER_ITEMS_SQL),
    "clean_order_headers": (fq.clean_order_headers, sql.CLEAN_ORDER_HEADERS_SQL),
    "clean_customers": (fq.clean_customers, sql.CLEAN_CUSTOMERS_SQL),
    "join_items_orders": (fq.join_items_orders, sql.JOIN_ITEMS_ORDERS_SQL),
    "join_customers": (fq.join_customers, sql.JOIN_CUSTOMERS_SQL),
    "final_projection": (fq.final_projection, sql.ORDER_FACTS_SQL),
    "required_columns": (fq.required_columns, sql.REQUIRED_COLUMNS_SQL),
    "null_profile": (fq.null_profile, sql.NULL_PROFILE_SQL),
    "validate_tables": (fq.validate_tables, sql.VALIDATE_TABLES_SQL),
    "non_empty_gate": (fq.non_empty_gate, sql.NON_EMPTY_GATE_SQL),
    "min_input_gate": (fq.min_input_gate, sql.MIN_INPUT_GATE_SQL),
    "empty_output_gate": (fq.empty_output_gate, sql.EMPTY_OUTPUT_GATE_SQL),
    "duplicate_count": (fq.duplicate_count, sql.DUPLICATE_COUNT_SQL),
    "conflicting_duplicates": (fq.conflicting_duplicates, sql.CONFLICTING_DUPLICATES_SQL),
    "invalid_numeric_profile": (fq.invalid_numeric_profile, sql.INVALID_NUMERIC_PROFILE_SQL),
    "status_profile": (fq.status_profile, sql.STATUS_PROFILE_SQL),
    "stage_counts": (fq.stage_counts, sql.STAGE_COUNTS_SQL),
    "drop_reasons": (fq.drop_reasons, sql.DROP_REASONS_SQL),
    "join_loss_report": (fq.join_loss_report, sql.JOIN_LOSS_REPORT_SQL),
    "seller_revenue": (fq.seller_revenue, sql.SELLER_REVENUE_SQL),
    "delivery_performance": (fq.delivery_performance, sql.DELIVERY_PERFORMANCE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    query, reference = CASES[name]
    folder = f"{data_root()}/{scale}"
    assert_same_rows(query(spark, folder), folder, reference)
