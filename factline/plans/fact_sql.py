"""The fact build and the queries over it, stated as plain SQL.

Plain SQL over the raw tables ``customers``, ``order_headers`` and
``order_items`` (DuckDB dialect), stating the same results as the DataFrame
code in its own terms: window ranks for the dedups, a regular-expression
gate plus ``TRY_CAST`` for numbers, ``try_strptime`` for purchase times and
decimal sums for revenue. The tests compare the Spark queries with it.
"""

# The common table expressions of the fact build, one per stage.
FACT_BUILD_SQL = r"""
WITH items_raw AS (
    SELECT order_id, order_item_id, price, freight_value FROM order_items
),
items_not_null AS (
    SELECT * FROM items_raw WHERE order_id IS NOT NULL AND price IS NOT NULL
),
items_dedup AS (
    SELECT order_id, order_item_id, price, freight_value FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, order_item_id
            ORDER BY price ASC NULLS LAST, freight_value ASC NULLS LAST) AS rn
        FROM items_not_null) WHERE rn = 1
),
items_cast AS (
    SELECT order_id, order_item_id,
        CASE WHEN regexp_full_match(price, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*')
             THEN CASE WHEN lower(price) LIKE '%nan%' THEN 'NaN'::DOUBLE
                       ELSE TRY_CAST(trim(price, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END
        END AS price,
        CASE WHEN regexp_full_match(freight_value, '\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*')
             THEN CASE WHEN lower(freight_value) LIKE '%nan%' THEN 'NaN'::DOUBLE
                       ELSE TRY_CAST(trim(freight_value, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END
        END AS freight_value
    FROM items_dedup
),
items_valid AS (
    SELECT order_id, order_item_id, price, freight_value,
        CASE WHEN isfinite(price + freight_value)
             THEN round(CAST(CAST(price + freight_value AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE
             ELSE price + freight_value END AS total_value
    FROM items_cast
    WHERE price IS NOT NULL AND NOT isnan(price)
      AND freight_value IS NOT NULL AND NOT isnan(freight_value)
),
orders_raw AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp FROM order_headers
),
orders_not_null AS (
    SELECT * FROM orders_raw WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
orders_dedup AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
                     order_purchase_timestamp ASC NULLS LAST) AS rn
        FROM orders_not_null) WHERE rn = 1
),
orders_delivered AS (
    SELECT order_id, customer_id, order_status,
        CASE WHEN regexp_full_match(order_purchase_timestamp,
                '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z?)?\s*')
             THEN try_strptime(trim(order_purchase_timestamp, chr(32) || chr(9) || chr(10) || chr(13)),
                  ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%SZ',
                   '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%S.%f',
                   '%Y-%m-%d %H:%M', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%MZ', '%Y-%m-%d'])
        END AS order_purchase_timestamp
    FROM orders_dedup WHERE order_status = 'delivered'
),
customers_raw AS (
    SELECT customer_id, customer_city, customer_state FROM customers
),
customers_dedup AS (
    SELECT customer_id, customer_city, customer_state FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
        FROM customers_raw) WHERE rn = 1
),
customers_clean AS (
    SELECT customer_id, customer_city, upper(coalesce(customer_state, '')) AS customer_state
    FROM customers_dedup
),
joined_orders AS (
    SELECT i.order_id, i.order_item_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
           i.price, i.freight_value, i.total_value
    FROM items_valid i JOIN orders_delivered o ON i.order_id = o.order_id
),
joined AS (
    SELECT j.*, c.customer_city, c.customer_state
    FROM joined_orders j JOIN customers_clean c ON j.customer_id = c.customer_id
),
facts AS (
    SELECT order_id, customer_id, customer_city, customer_state, order_status,
           order_purchase_timestamp, price, freight_value, total_value
    FROM joined
)
"""

# Exact revenue: decimal sum of the finite values, or the double sum when a
# group holds an infinity; rounded half away from zero to 2 places.
REVENUE_SQL = (
    "CASE WHEN count(*) FILTER (WHERE NOT isfinite(total_value)) > 0 THEN sum(total_value) "
    "ELSE round(sum(CASE WHEN isfinite(total_value) THEN CAST(total_value AS DECIMAL(38, 2)) END), 2)::DOUBLE END"
)

ORDER_FACTS_SQL = FACT_BUILD_SQL + "SELECT * FROM facts"

REVENUE_BY_CITY_SQL = FACT_BUILD_SQL + f"""
SELECT customer_city, count(*) AS order_count, {REVENUE_SQL} AS total_revenue
FROM facts GROUP BY customer_city
"""

TOP_CITIES_SQL = FACT_BUILD_SQL + f"""
SELECT customer_city, count(*) AS order_count, {REVENUE_SQL} AS total_revenue
FROM facts GROUP BY customer_city
ORDER BY total_revenue DESC, customer_city ASC NULLS FIRST LIMIT 10
"""

REVENUE_BY_STATE_SQL = FACT_BUILD_SQL + f"""
SELECT customer_state, count(*) AS order_count, {REVENUE_SQL} AS total_revenue
FROM facts GROUP BY customer_state
"""

MONTHLY_REVENUE_SQL = FACT_BUILD_SQL + f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count, {REVENUE_SQL} AS total_revenue
FROM facts GROUP BY 1
"""

DISTINCT_STATUS_SQL = FACT_BUILD_SQL + "SELECT DISTINCT order_status FROM facts"

FACT_QUALITY_COUNTS_SQL = FACT_BUILD_SQL + """
SELECT count(*) AS fact_rows,
       count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_timestamp_rows,
       count(*) FILTER (WHERE customer_state = '') AS empty_state_rows,
       count(*) FILTER (WHERE customer_city IS NULL) AS null_city_rows
FROM facts
"""

EMPTY_OUTPUT_GATE_SQL = FACT_BUILD_SQL + """
SELECT count(*) AS fact_rows, count(*) > 0 AS passed FROM facts
"""

CLEAN_ORDER_ITEMS_SQL = FACT_BUILD_SQL + "SELECT * FROM items_valid"

CLEAN_ORDER_HEADERS_SQL = FACT_BUILD_SQL + "SELECT * FROM orders_delivered"

CLEAN_CUSTOMERS_SQL = FACT_BUILD_SQL + "SELECT * FROM customers_clean"

JOIN_ITEMS_ORDERS_SQL = FACT_BUILD_SQL + "SELECT * FROM joined_orders"

JOIN_CUSTOMERS_SQL = FACT_BUILD_SQL + "SELECT * FROM joined"

DEDUP_ORDER_ITEMS_SQL = FACT_BUILD_SQL + "SELECT * FROM items_dedup"

DEDUP_ORDER_HEADERS_SQL = FACT_BUILD_SQL + "SELECT * FROM orders_dedup"

DEDUP_CUSTOMERS_SQL = FACT_BUILD_SQL + "SELECT * FROM customers_dedup"

STAGE_COUNTS_SQL = FACT_BUILD_SQL + """
SELECT 'customers_raw' AS stage, count(*) AS row_count FROM customers_raw
UNION ALL SELECT 'customers_dedup', count(*) FROM customers_dedup
UNION ALL SELECT 'orders_raw', count(*) FROM orders_raw
UNION ALL SELECT 'orders_not_null', count(*) FROM orders_not_null
UNION ALL SELECT 'orders_dedup', count(*) FROM orders_dedup
UNION ALL SELECT 'orders_delivered', count(*) FROM orders_delivered
UNION ALL SELECT 'items_raw', count(*) FROM items_raw
UNION ALL SELECT 'items_not_null', count(*) FROM items_not_null
UNION ALL SELECT 'items_dedup', count(*) FROM items_dedup
UNION ALL SELECT 'items_valid_numeric', count(*) FROM items_valid
UNION ALL SELECT 'joined_orders', count(*) FROM joined_orders
UNION ALL SELECT 'output', count(*) FROM facts
"""

DROP_REASONS_SQL = FACT_BUILD_SQL + """
SELECT 'order_items' AS table_name, 'critical_null' AS reason,
       (SELECT count(*) FROM items_raw) - (SELECT count(*) FROM items_not_null) AS removed_rows
UNION ALL SELECT 'order_items', 'duplicate',
       (SELECT count(*) FROM items_not_null) - (SELECT count(*) FROM items_dedup)
UNION ALL SELECT 'order_items', 'invalid_numeric',
       (SELECT count(*) FROM items_dedup) - (SELECT count(*) FROM items_valid)
UNION ALL SELECT 'order_items', 'no_order',
       (SELECT count(*) FROM items_valid) - (SELECT count(*) FROM joined_orders)
UNION ALL SELECT 'order_headers', 'critical_null',
       (SELECT count(*) FROM orders_raw) - (SELECT count(*) FROM orders_not_null)
UNION ALL SELECT 'order_headers', 'duplicate',
       (SELECT count(*) FROM orders_not_null) - (SELECT count(*) FROM orders_dedup)
UNION ALL SELECT 'order_headers', 'not_delivered',
       (SELECT count(*) FROM orders_dedup) - (SELECT count(*) FROM orders_delivered)
UNION ALL SELECT 'customers', 'duplicate',
       (SELECT count(*) FROM customers_raw) - (SELECT count(*) FROM customers_dedup)
UNION ALL SELECT 'facts', 'no_customer',
       (SELECT count(*) FROM joined_orders) - (SELECT count(*) FROM facts)
"""

JOIN_LOSS_REPORT_SQL = FACT_BUILD_SQL + """
SELECT 'items_orders' AS stage, count(*) AS left_rows,
       count(*) FILTER (WHERE order_id IN (SELECT order_id FROM orders_delivered)) AS matched_rows,
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM orders_delivered)) AS unmatched_rows
FROM items_valid
UNION ALL
SELECT 'facts_customers', count(*),
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM customers_clean WHERE customer_id IS NOT NULL)),
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers_clean WHERE customer_id IS NOT NULL))
FROM joined_orders
"""

INVALID_NUMERIC_PROFILE_SQL = FACT_BUILD_SQL + """
SELECT 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS null_count FROM items_cast
UNION ALL
SELECT 'freight_value', count(*) FILTER (WHERE freight_value IS NULL) FROM items_cast
"""

# Number text to double, as a reusable expression over a column named {c}.
NUMBER_TEXT_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    "|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\\s*') "
    "THEN CASE WHEN lower({c}) LIKE '%nan%' THEN 'NaN'::DOUBLE "
    "ELSE TRY_CAST(trim({c}, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END END"
)

STATUS_FILTER_SQL = "SELECT * FROM order_headers WHERE order_status = 'delivered'"

CAST_NUMERIC_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
       {NUMBER_TEXT_SQL.format(c='price')} AS price, {NUMBER_TEXT_SQL.format(c='freight_value')} AS freight_value
FROM order_items
"""

DROP_INVALID_NUMERIC_SQL = f"""
SELECT * FROM ({CAST_NUMERIC_SQL}) t
WHERE price IS NOT NULL AND NOT isnan(price) AND freight_value IS NOT NULL AND NOT isnan(freight_value)
"""

TOTAL_VALUE_SQL = f"""
SELECT order_id, order_item_id, price, freight_value,
       CASE WHEN isfinite(coalesce(price, 0) + coalesce(freight_value, 0))
            THEN round(CAST(CAST(coalesce(price, 0) + coalesce(freight_value, 0) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE
            ELSE coalesce(price, 0) + coalesce(freight_value, 0) END AS total_value
FROM ({CAST_NUMERIC_SQL}) t
"""

NORMALIZE_STATE_SQL = """
SELECT customer_id, customer_city, upper(coalesce(customer_state, '')) AS customer_state FROM customers
"""

PARSE_TIMESTAMP_SQL = r"""
SELECT order_id,
    CASE WHEN regexp_full_match(order_purchase_timestamp,
            '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z?)?\s*')
         THEN try_strptime(trim(order_purchase_timestamp, chr(32) || chr(9) || chr(10) || chr(13)),
              ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%SZ',
               '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%S.%f',
               '%Y-%m-%d %H:%M', '%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%MZ', '%Y-%m-%d'])
    END AS order_purchase_timestamp
FROM order_headers
"""

DROP_CRITICAL_NULLS_SQL = "SELECT * FROM order_items WHERE order_id IS NOT NULL AND price IS NOT NULL"

NULL_PROFILE_SQL = """
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_count FROM order_headers
UNION ALL SELECT 'order_headers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'price', count(*) FILTER (WHERE price IS NULL) FROM order_items
"""

VALIDATE_TABLES_SQL = """
SELECT 'customers' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM customers
UNION ALL SELECT 'order_headers', count(*), count(*) FILTER (WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) FROM order_headers
UNION ALL SELECT 'order_items', count(*), count(*) FILTER (WHERE order_id IS NOT NULL AND price IS NOT NULL) FROM order_items
"""

NON_EMPTY_GATE_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM customers
UNION ALL SELECT 'order_headers', count(*), count(*) = 0 FROM order_headers
UNION ALL SELECT 'order_items', count(*), count(*) = 0 FROM order_items
"""

MIN_INPUT_GATE_SQL = """
SELECT total_rows, 1::BIGINT AS min_rows, total_rows >= 1 AS passed FROM (
    SELECT ((SELECT count(*) FROM customers) + (SELECT count(*) FROM order_headers)
            + (SELECT count(*) FROM order_items))::BIGINT AS total_rows)
"""

DUPLICATE_COUNT_SQL = """
SELECT 'customers' AS table_name,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers)) AS duplicate_rows
FROM customers
UNION ALL
SELECT 'order_headers', count(*) - count(DISTINCT order_id)
FROM order_headers WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
UNION ALL
SELECT 'order_items', count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items
                                   WHERE order_id IS NOT NULL AND price IS NOT NULL))
FROM order_items WHERE order_id IS NOT NULL AND price IS NOT NULL
"""

CONFLICTING_DUPLICATES_SQL = """
SELECT 'customers' AS table_name,
       count(*) FILTER (WHERE n > 1) AS duplicate_keys, count(*) FILTER (WHERE v > 1) AS conflicting_keys
FROM (SELECT customer_id, count(*) AS n, count(DISTINCT (customer_city, customer_state)) AS v
      FROM customers GROUP BY customer_id)
UNION ALL
SELECT 'order_headers', count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE v > 1)
FROM (SELECT order_id, count(*) AS n,
             count(DISTINCT (customer_id, order_status, order_purchase_timestamp)) AS v
      FROM order_headers GROUP BY order_id)
UNION ALL
SELECT 'order_items', count(*) FILTER (WHERE n > 1), count(*) FILTER (WHERE v > 1)
FROM (SELECT order_id, order_item_id, count(*) AS n, count(DISTINCT (price, freight_value)) AS v
      FROM order_items GROUP BY order_id, order_item_id)
"""

STATUS_PROFILE_SQL = """
SELECT order_status, count(*) AS row_count, coalesce(order_status = 'delivered', false) AS kept
FROM order_headers GROUP BY order_status
"""

REQUIRED_COLUMNS_SQL = """
SELECT t.table_name, t.column_name,
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = t.table_name AND c.column_name = t.column_name) AS present
FROM (VALUES ('customers', 'customer_id'), ('customers', 'customer_city'), ('customers', 'customer_state'),
             ('order_headers', 'order_id'), ('order_headers', 'customer_id'),
             ('order_headers', 'order_status'), ('order_headers', 'order_purchase_timestamp'),
             ('order_items', 'order_id'), ('order_items', 'order_item_id'),
             ('order_items', 'price'), ('order_items', 'freight_value')) AS t(table_name, column_name)
"""

SELLER_REVENUE_SQL = FACT_BUILD_SQL + f"""
, item_sellers AS (
    SELECT order_id, order_item_id, seller_id FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, order_item_id
            ORDER BY price ASC NULLS LAST, freight_value ASC NULLS LAST, seller_id ASC NULLS LAST) AS rn
        FROM order_items WHERE order_id IS NOT NULL AND price IS NOT NULL) WHERE rn = 1
)
SELECT s.seller_id, count(*) AS item_count, count(DISTINCT j.order_id) AS order_count,
       {REVENUE_SQL} AS total_revenue
FROM joined j JOIN item_sellers s
  ON j.order_id = s.order_id AND j.order_item_id IS NOT DISTINCT FROM s.order_item_id
GROUP BY s.seller_id
"""

# Text to timestamp as in the fact build, for a column named {c}.
TIMESTAMP_TEXT_SQL = (
    "CASE WHEN regexp_full_match({c}, "
    "'\\s*[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?Z?)?\\s*') "
    "THEN try_strptime(trim({c}, chr(32) || chr(9) || chr(10) || chr(13)), "
    "['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%d %H:%M:%S.%f', "
    "'%Y-%m-%dT%H:%M:%S.%fZ', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%d %H:%M', '%Y-%m-%dT%H:%M', "
    "'%Y-%m-%dT%H:%MZ', '%Y-%m-%d']) END"
)

DELIVERY_PERFORMANCE_SQL = FACT_BUILD_SQL + f"""
, delivery_orders AS (
    SELECT order_id, customer_id,
           {TIMESTAMP_TEXT_SQL.format(c='order_purchase_timestamp')} AS purchased,
           {TIMESTAMP_TEXT_SQL.format(c='order_delivered_customer_date')} AS delivered,
           {TIMESTAMP_TEXT_SQL.format(c='order_estimated_delivery_date')} AS promised
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
                     order_purchase_timestamp ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
                     order_estimated_delivery_date ASC NULLS LAST) AS rn
        FROM order_headers WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)
    WHERE rn = 1 AND order_status = 'delivered'
)
SELECT c.customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE floor(epoch_us(delivered) / 86400000000) > floor(epoch_us(promised) / 86400000000)) AS late_orders,
       round(avg(epoch_us(delivered) - epoch_us(purchased)) / 86400000000, 2) AS avg_delivery_days
FROM delivery_orders o JOIN customers_clean c ON o.customer_id = c.customer_id
GROUP BY c.customer_state
"""
