-- Order ids landed more than once.
WITH versions AS (
    SELECT order_id, customer_id, product_id, order_date, order_ts, region, channel, payment_method, status, quantity, unit_price, discount_pct, order_amount_raw, ingest_ts, COUNT(*) AS copies FROM orders_raw WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, SUM(copies)::BIGINT AS row_count, COUNT(*) AS version_count,
       MIN(ingest_ts) AS first_ingest_ts, MAX(ingest_ts) AS last_ingest_ts
FROM versions GROUP BY order_id HAVING SUM(copies) >= 2
