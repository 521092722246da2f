-- Customer rows whose segment breaks the id rule.
WITH e AS (
    SELECT customer_id, segment,
           CASE WHEN customer_id % 100 = 0 THEN 'VIP' WHEN customer_id % 10 = 0 THEN 'Loyal' ELSE 'Regular' END AS expected_segment
    FROM customers_raw
)
SELECT * FROM e WHERE segment IS NULL OR segment <> expected_segment
