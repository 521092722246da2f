-- Orders with two or more distinct versions, by first and last landed status.
WITH versions AS (
    SELECT DISTINCT * FROM orders_raw WHERE order_id IS NOT NULL
),
ranked AS (
    SELECT order_id, status,
           COUNT(*) OVER (PARTITION BY order_id) AS versions,
           row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts ASC, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST, order_date ASC NULLS FIRST, order_ts ASC NULLS FIRST, region ASC NULLS FIRST, channel ASC NULLS FIRST, payment_method ASC NULLS FIRST, status ASC NULLS FIRST, quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, discount_pct ASC NULLS FIRST, order_amount_raw ASC NULLS FIRST) AS from_first,
           row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST, order_date ASC NULLS FIRST, order_ts ASC NULLS FIRST, region ASC NULLS FIRST, channel ASC NULLS FIRST, payment_method ASC NULLS FIRST, status ASC NULLS FIRST, quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, discount_pct ASC NULLS FIRST, order_amount_raw ASC NULLS FIRST) AS from_last
    FROM versions
),
per_order AS (
    SELECT order_id,
           max(CASE WHEN from_first = 1 THEN status END) AS first_status,
           max(CASE WHEN from_last = 1 THEN status END) AS last_status,
           max(versions) AS versions
    FROM ranked GROUP BY order_id
)
SELECT first_status, last_status, COUNT(*) AS order_count
FROM per_order WHERE versions >= 2
GROUP BY first_status, last_status
