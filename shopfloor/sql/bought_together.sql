-- Pairs of products that a thousandth of all buyers, and at least two, bought both of.
WITH bought AS (
    SELECT DISTINCT customer_id, product_id FROM orders_raw
    WHERE status = 'COMPLETED' AND customer_id IS NOT NULL AND product_id IS NOT NULL
),
buyers AS (SELECT COUNT(DISTINCT customer_id) AS n FROM bought),
sizes AS (SELECT product_id, COUNT(*) AS customers FROM bought GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS customers_both
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, a.customers AS customers_a, b.customers AS customers_b, customers_both,
       CAST(customers_both AS DOUBLE) * n / (CAST(a.customers AS DOUBLE) * b.customers) AS lift
FROM pairs JOIN sizes a ON a.product_id = product_a JOIN sizes b ON b.product_id = product_b, buyers
WHERE customers_both >= 2 AND customers_both * 1000 >= n
