-- All orders joined to customers on the skewed customer key.
SELECT o.customer_id, o.order_id, o.product_id, o.status, o.order_amount_raw, c.segment, c.country
FROM orders_raw o JOIN customers_raw c ON o.customer_id = c.customer_id
