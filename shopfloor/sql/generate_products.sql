-- Products 1..n for the raw zone's scale, prices in integer cents.
WITH ids AS (SELECT unnest(range(1, CAST(floor(50000 * (SELECT COUNT(*) / 3036000.0::DOUBLE FROM orders_raw) + 0.5) AS BIGINT) + 1)) AS product_id),
d AS (
    SELECT product_id,
           500 + ('0x' || substr(md5(CAST(product_id AS VARCHAR) || ':cost'), 1, 8))::BIGINT % 20001 AS cost_cents,
           130000 + ('0x' || substr(md5(CAST(product_id AS VARCHAR) || ':markup'), 1, 8))::BIGINT % 90001 AS factor
    FROM ids
)
SELECT product_id,
       'Product_' || CAST(product_id AS VARCHAR) AS product_name,
       (['Electronics', 'Apparel', 'Home', 'Grocery', 'Sports', 'Books', 'Toys', 'Beauty', 'Automotive', 'Garden'])[1 + ('0x' || substr(md5(CAST(product_id AS VARCHAR) || ':category'), 1, 8))::BIGINT % 10] AS category,
       'Brand_' || CAST(product_id % 500 AS VARCHAR) AS brand,
       cost_cents / 100.0::DOUBLE AS cost,
       ((cost_cents * factor + 50000) // 100000) / 100.0::DOUBLE AS list_price
FROM d
