-- Rows, rows landing more than a day late, and the largest landing delay per order date.
WITH d AS (
    SELECT order_date, (epoch_us(ingest_ts) - epoch_us(order_ts)) / 1000000.0::DOUBLE AS delay_s
    FROM orders_raw
)
SELECT order_date, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE delay_s > 86400) AS late_rows,
       MAX(delay_s) / 3600.0::DOUBLE AS max_delay_hours
FROM d GROUP BY order_date
