-- Row counts of the three raw star-schema tables.
SELECT 'orders_raw' AS table_name, COUNT(*) AS row_count FROM orders_raw
UNION ALL SELECT 'customers_raw', COUNT(*) FROM customers_raw
UNION ALL SELECT 'products_raw', COUNT(*) FROM products_raw
