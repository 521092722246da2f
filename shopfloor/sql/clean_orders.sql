-- Completed orders with exact amounts and region-order keys.
SELECT order_id,
       concat_ws('-', region, CAST(order_id AS VARCHAR)) AS order_key,
       customer_id, product_id, order_date, region, channel,
       CASE WHEN regexp_full_match(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2)) END AS order_amount
FROM orders_raw
WHERE status = 'COMPLETED'
