-- Orders whose customer or product is NULL or unknown.
WITH flags AS (
    SELECT o.order_id, o.customer_id, o.product_id,
           o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers_raw c WHERE c.customer_id = o.customer_id) AS missing_customer,
           o.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products_raw p WHERE p.product_id = o.product_id) AS missing_product
    FROM orders_raw o
)
SELECT * FROM flags WHERE missing_customer OR missing_product
