-- Periods of activity per customer that end after 30 days without an order.
WITH moments AS (
    SELECT DISTINCT customer_id, order_ts, order_id FROM orders_raw WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
), gaps AS (
    SELECT *, max(order_ts) OVER (
        PARTITION BY customer_id ORDER BY order_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS before
    FROM moments
), numbered AS (
    SELECT *, count(DISTINCT CASE WHEN before IS NULL OR order_ts >= before + INTERVAL 30 DAY THEN order_ts END) OVER (
        PARTITION BY customer_id ORDER BY order_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS session
    FROM gaps
), sessions AS (
    SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS session_end, count(DISTINCT order_id) AS order_count
    FROM numbered
    GROUP BY customer_id, session
)
SELECT *, CAST(floor(epoch(session_start - lag(session_end) OVER (PARTITION BY customer_id ORDER BY session_start)) / 86400) AS INT) AS days_away
FROM sessions
