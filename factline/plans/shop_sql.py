"""The queries of ``shop_queries`` as plain SQL (DuckDB dialect), in their own terms."""

from factline.plans.fact_sql import FACT_BUILD_SQL


def _time(column: str) -> str:
    """A time read from ISO-8601 text; NULL for other text."""
    layout = r"'\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z?)?\s*'"
    forms = [f"'%Y-%m-%d{t}%H:%M{s}{z}'" for t in " T" for s in ("", ":%S", ":%S.%f") for z in ("", "Z")] + ["'%Y-%m-%d'"]
    return f"CASE WHEN regexp_full_match({column}, {layout}) THEN try_strptime(trim({column}, chr(32) || chr(9) || chr(10) || chr(13)), [{', '.join(forms)}]) END"


PRODUCT_COMPANIONS_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL),
together AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS n
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY n DESC, companion_id) AS rank, companion_id, n AS orders_together,
       n / (SELECT count(*) FROM held WHERE held.product_id = together.product_id) AS share
FROM together QUALIFY rank <= 5
"""

_PERSONS_SQL = FACT_BUILD_SQL + """,
persons AS (SELECT customer_id, min(customer_unique_id) AS person FROM customers GROUP BY 1),
known AS (SELECT facts.*, person, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month FROM facts JOIN persons USING (customer_id))
"""

CUSTOMER_RETENTION_SQL = _PERSONS_SQL + """,
active AS (SELECT DISTINCT person, date_trunc('month', order_purchase_timestamp) AS month FROM known WHERE order_purchase_timestamp IS NOT NULL),
cohorts AS (SELECT person, min(month) AS first FROM active GROUP BY 1),
sizes AS (SELECT first, count(*) AS cohort_persons FROM cohorts GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort_month, date_diff('month', first, month) AS months_after, count(*) AS active_persons,
       cohort_persons, count(*) / cohort_persons AS retention
FROM active JOIN cohorts USING (person) JOIN sizes USING (first) GROUP BY first, month, cohort_persons
"""

ANONYMOUS_FACTS_SQL = _PERSONS_SQL + """,
rows AS (SELECT *, row_number() OVER () AS n FROM known),
one AS (SELECT *, (SELECT count(DISTINCT person) FROM known k WHERE k.customer_city IS NOT DISTINCT FROM rows.customer_city
        AND k.customer_state = rows.customer_state AND k.purchase_month IS NOT DISTINCT FROM rows.purchase_month) >= 10 AS ok FROM rows),
two AS (SELECT *, (SELECT count(DISTINCT person) FROM one k WHERE NOT k.ok AND k.customer_state = one.customer_state
        AND k.purchase_month IS NOT DISTINCT FROM one.purchase_month) >= 10 AS ok2 FROM one WHERE NOT ok),
three AS (SELECT *, (SELECT count(DISTINCT person) FROM two k WHERE NOT k.ok2 AND k.purchase_month IS NOT DISTINCT FROM two.purchase_month) >= 10 AS ok3 FROM two WHERE NOT ok2)
SELECT customer_city, customer_state, purchase_month, price, freight_value, total_value FROM one WHERE ok
UNION ALL SELECT NULL, customer_state, purchase_month, price, freight_value, total_value FROM two WHERE ok2
UNION ALL SELECT NULL, NULL, purchase_month, price, freight_value, total_value FROM three WHERE ok3
"""

SELLER_RECORD_AT_PURCHASE_SQL = f"""
WITH read AS (
    SELECT order_id, {_time('order_purchase_timestamp')} AS p, {_time('order_delivered_customer_date')} AS d, {_time('order_estimated_delivery_date')} AS e
    FROM order_headers WHERE order_id IS NOT NULL AND order_status = 'delivered'
),
settled AS (
    SELECT order_id, any_value(p) AS p, any_value(d) AS d, any_value(d::DATE > e::DATE) AS late
    FROM (SELECT DISTINCT * FROM read WHERE p IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL) GROUP BY 1 HAVING count(*) = 1
),
sold AS (SELECT * FROM settled JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) USING (order_id))
SELECT a.order_id, a.seller_id, a.p AS purchased_at, count(b.order_id) AS delivered_before, avg(b.late::INT) AS late_share, max(b.d) AS last_delivery_at,
       count(b.order_id) FILTER (b.d >= a.p - INTERVAL 2160 HOURS) AS delivered_90d, avg(b.late::INT) FILTER (b.d >= a.p - INTERVAL 2160 HOURS) AS late_share_90d
FROM sold a LEFT JOIN sold b ON a.seller_id = b.seller_id AND b.d < a.p AND a.order_id <> b.order_id GROUP BY a.order_id, a.seller_id, a.p
"""

OPEN_DELIVERIES_BY_DAY_SQL = FACT_BUILD_SQL + f""",
orders AS (
    SELECT order_id, min(customer_id) AS customer_id, min({_time('order_delivered_carrier_date')})::DATE AS h,
           min({_time('order_delivered_customer_date')})::DATE AS d, min({_time('order_estimated_delivery_date')})::DATE AS e
    FROM order_headers WHERE order_id IS NOT NULL GROUP BY 1 HAVING h IS NOT NULL
),
placed AS (SELECT orders.*, coalesce(customer_state, '') AS state FROM orders LEFT JOIN customers_clean USING (customer_id)),
days AS (SELECT unnest(generate_series(min(h), max(greatest(h, d)), INTERVAL 1 DAY))::DATE AS day FROM placed)
SELECT s.state AS customer_state, day, count(o.order_id) AS open_orders, count(o.order_id) FILTER (o.e < day) AS overdue_orders
FROM (SELECT DISTINCT state FROM placed) s CROSS JOIN days LEFT JOIN placed o ON o.state = s.state AND o.h <= day AND (o.d IS NULL OR o.d > day)
GROUP BY ALL
"""

STAGE_TIMINGS_SQL = """
WITH stages AS (
    SELECT run_id, event::JSON -> 'Stage Info' AS s FROM run_events
    WHERE CASE WHEN json_valid(event) THEN json_type(event) = 'OBJECT' AND event ->> 'Event' = 'SparkListenerStageCompleted' ELSE false END
)
SELECT DISTINCT run_id, (s ->> 'Stage ID')::BIGINT AS stage_id, (s ->> 'Stage Attempt ID')::BIGINT AS attempt, s ->> 'Stage Name' AS stage_name,
       make_timestamp((s ->> 'Submission Time')::BIGINT * 1000) AS submitted_at,
       (s ->> 'Completion Time')::BIGINT - (s ->> 'Submission Time')::BIGINT AS wall_ms, (s ->> 'Failure Reason') IS NOT NULL AS failed
FROM stages
"""
