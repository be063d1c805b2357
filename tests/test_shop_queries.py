"""Queries about shoppers, sellers and deliveries: against SQL, and on small tables with known results."""

from __future__ import annotations

import pytest
from factline.plans import shop_sql as sql
from factline.plans.deliveries import late_delivery_forecast


def test_forecast_knows_nothing_of_the_delivery_itself(spark):
    """Orders made up for the test: the last two differ only in when they were delivered."""
    def order(i, bought, delivered):
        return (f"o{i}", f"c{i % 2}", "delivered", f"{bought} 10:00:00", f"{delivered} 10:00:00", "2023-08-20 00:00:00" if i >= 20 else "2023-02-10 00:00:00")

    past = [order(i, f"2023-01-{i + 1:02d}", f"2023-02-{i + 1:02d}") for i in range(20)]
    asked = [order(20, "2023-08-01", "2023-08-10"), order(22, "2023-08-01", "2023-09-10")]
    columns = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    headers = spark.createDataFrame(past + asked, ", ".join(f"{c} string" for c in columns))
    customers = spark.createDataFrame([("c0", "x", "AA")], "customer_id string, customer_city string, customer_state string")
    items = spark.createDataFrame([("o1", "s", "1.00")], "order_id string, seller_id string, freight_value string")
    on_time, late = sorted(late_delivery_forecast(customers, headers, items).collect(), key=lambda r: r.order_id)
    assert (on_time.late, late.late) == (False, True) and on_time.late_probability == late.late_probability
    none_learned = late_delivery_forecast(customers, headers.where("order_id IN ('o20', 'o22')"), items).collect()
    assert [r.late_probability for r in none_learned] == [0.5, 0.5]
