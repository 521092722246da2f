-- The products as written.
SELECT * FROM products_raw
