-- Each order with the last price paid earlier for its product.
WITH priced AS (
    SELECT product_id, order_ts, unit_price,
           row_number() OVER (PARTITION BY product_id, order_ts ORDER BY order_id DESC NULLS LAST, unit_price DESC) AS place
    FROM orders_raw
    WHERE unit_price IS NOT NULL AND product_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT o.order_id, o.product_id, o.order_ts, o.unit_price,
       p.order_ts AS previous_ts, p.unit_price AS previous_price, o.unit_price - p.unit_price AS price_change
FROM orders_raw o
ASOF LEFT JOIN (SELECT * FROM priced WHERE place = 1) p ON o.product_id = p.product_id AND o.order_ts > p.order_ts
