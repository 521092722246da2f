-- The region-order key of every raw order.
SELECT order_id, concat_ws('-', region, CAST(order_id AS VARCHAR)) AS order_key FROM orders_raw
