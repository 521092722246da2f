-- Customers ranked against all others on three measures, in fifths.
WITH activity AS (
    SELECT customer_id, MAX(order_date) AS last_order_date, COUNT(order_id) AS order_count,
           SUM(CASE WHEN regexp_full_match(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2)) END) AS revenue
    FROM orders_raw WHERE status = 'COMPLETED' AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, last_order_date, order_count, CAST(revenue AS DOUBLE) AS customer_revenue,
       CAST(1 + (5 * (RANK() OVER (ORDER BY last_order_date NULLS FIRST) - 1)) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY order_count) - 1)) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY revenue NULLS FIRST) - 1)) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM activity
