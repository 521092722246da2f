-- Distinct customers per region in the 1, 7 and 28 days up to every calendar day.
WITH kept AS (
    SELECT DISTINCT region, customer_id, order_date FROM orders_raw
    WHERE status = 'COMPLETED' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM kept)
SELECT day, region,
       COUNT(DISTINCT customer_id) FILTER (order_date = day) AS customers_1d,
       COUNT(DISTINCT customer_id) FILTER (order_date > day - 7) AS customers_7d,
       COUNT(DISTINCT customer_id) AS customers_28d
FROM days JOIN kept ON order_date <= day AND order_date > day - 28
GROUP BY day, region
