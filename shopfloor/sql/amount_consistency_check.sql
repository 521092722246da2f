-- Orders whose money text disagrees with quantity, price and discount.
WITH c AS (
    SELECT order_id, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2)) END AS order_amount,
           CAST(round(CAST(quantity AS DECIMAL(10, 0)) * CAST(unit_price AS DECIMAL(12, 2))
                      * (1 - CAST(discount_pct AS DECIMAL(4, 2))), 2) AS DECIMAL(18, 2)) AS expected_amount
    FROM orders_raw
)
SELECT order_id, order_amount, expected_amount, CAST(order_amount - expected_amount AS DECIMAL(18, 2)) AS difference
FROM c WHERE order_amount IS NOT NULL AND expected_amount IS NOT NULL AND order_amount <> expected_amount
