-- Raw orders with labels in their proper spelling and unreadable amounts recomputed.
WITH mended AS (
    SELECT *, CASE WHEN upper(regexp_replace(region, '^\s+|\s+$', '', 'g')) IN ('NA', 'EU', 'APAC', 'LATAM', 'MEA') THEN upper(regexp_replace(region, '^\s+|\s+$', '', 'g')) ELSE region END AS new_region,
           CASE WHEN lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) IN ('web', 'mobile_app', 'marketplace', 'store') THEN lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) ELSE channel END AS new_channel,
           CASE WHEN lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) IN ('credit_card', 'debit_card', 'paypal', 'upi', 'cod') THEN lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')) ELSE payment_method END AS new_payment_method,
           CASE WHEN upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('COMPLETED', 'CANCELLED', 'RETURNED', 'PENDING') THEN upper(regexp_replace(status, '^\s+|\s+$', '', 'g')) ELSE status END AS new_status,
           CASE WHEN regexp_full_match(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2)) END AS amount,
           CAST(round(CAST(quantity AS DECIMAL(10, 0)) * CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(16, 6))
                * (1 - CAST(CAST(discount_pct AS VARCHAR) AS DECIMAL(8, 6))), 2) AS DECIMAL(18, 2)) AS computed
    FROM orders_raw
)
SELECT order_id, new_region AS region, new_channel AS channel, new_payment_method AS payment_method, new_status AS status,
       COALESCE(amount, computed) AS order_amount,
       list_filter([CASE WHEN new_region <> region THEN 'region' END, CASE WHEN new_channel <> channel THEN 'channel' END,
                    CASE WHEN new_payment_method <> payment_method THEN 'payment_method' END, CASE WHEN new_status <> status THEN 'status' END,
                    CASE WHEN amount IS NULL AND computed IS NOT NULL THEN 'order_amount' END], lambda r: r IS NOT NULL) AS repairs
FROM mended
