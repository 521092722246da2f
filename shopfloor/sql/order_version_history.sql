-- Distinct order rows with the next later landing time of the same order.
WITH versions AS (SELECT DISTINCT * FROM orders_raw WHERE order_id IS NOT NULL),
moments AS (
    SELECT order_id, ingest_ts, LEAD(ingest_ts) OVER (PARTITION BY order_id ORDER BY ingest_ts NULLS LAST) AS valid_to
    FROM (SELECT DISTINCT order_id, ingest_ts FROM versions)
)
SELECT v.* EXCLUDE (ingest_ts), v.ingest_ts AS valid_from, m.valid_to, m.valid_to IS NULL AS is_current
FROM versions v
JOIN moments m ON v.order_id = m.order_id AND v.ingest_ts IS NOT DISTINCT FROM m.ingest_ts
