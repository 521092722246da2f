-- Rows and share of each exact status text.
SELECT status, COUNT(*) AS row_count, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM orders_raw GROUP BY status
