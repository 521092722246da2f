-- The raw orders with region moved last.
SELECT * EXCLUDE (region), region FROM orders_raw
