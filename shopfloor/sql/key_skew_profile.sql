-- The 20 heaviest customer keys with share and ratio to the median key.
WITH counts AS (SELECT customer_id, COUNT(*) AS row_count FROM orders_raw GROUP BY customer_id),
stats AS (SELECT SUM(row_count) AS rows, median(row_count) AS med FROM counts)
SELECT customer_id, row_count, row_count / rows AS share, row_count / med AS ratio_to_median
FROM counts, stats
ORDER BY row_count DESC, customer_id ASC NULLS LAST
LIMIT 20
