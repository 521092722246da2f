-- Customers 1..n for the raw zone's scale, every value drawn from an md5 hash of the id.
WITH ids AS (SELECT unnest(range(1, CAST(floor(500000 * (SELECT COUNT(*) / 3036000.0::DOUBLE FROM orders_raw) + 0.5) AS BIGINT) + 1)) AS customer_id)
SELECT customer_id,
       'Customer_' || CAST(customer_id AS VARCHAR) AS full_name,
       'user' || CAST(customer_id AS VARCHAR) || '@example.com' AS email,
       (['NA', 'EU', 'APAC', 'LATAM', 'MEA'])[1 + ('0x' || substr(md5(CAST(customer_id AS VARCHAR) || ':country'), 1, 8))::BIGINT % 5] AS country,
       DATE '2018-01-01' + CAST(('0x' || substr(md5(CAST(customer_id AS VARCHAR) || ':signup'), 1, 8))::BIGINT % 2500 AS INTEGER) AS signup_date,
       CASE WHEN customer_id % 100 = 0 THEN 'VIP' WHEN customer_id % 10 = 0 THEN 'Loyal' ELSE 'Regular' END AS segment
FROM ids
