-- Every order's money text as an exact amount.
SELECT order_id, order_amount_raw, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2)) END AS order_amount,
       order_amount_raw IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2)) END) IS NOT NULL AS parse_ok
FROM orders_raw
