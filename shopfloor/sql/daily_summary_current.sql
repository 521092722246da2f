-- The daily summary over each order's last landed version.
WITH latest AS (
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingest_ts DESC NULLS LAST, customer_id ASC NULLS FIRST, product_id ASC NULLS FIRST, order_date ASC NULLS FIRST, order_ts ASC NULLS FIRST, region ASC NULLS FIRST, channel ASC NULLS FIRST, payment_method ASC NULLS FIRST, status ASC NULLS FIRST, quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST, discount_pct ASC NULLS FIRST, order_amount_raw ASC NULLS FIRST
    ) AS rn
    FROM orders_raw WHERE order_id IS NOT NULL
) WHERE rn = 1
),
enriched AS (
    SELECT o.order_id,
           concat_ws('-', o.region, CAST(o.order_id AS VARCHAR)) AS order_key,
           o.customer_id, o.product_id, o.order_date, o.region, o.channel,
           CASE WHEN regexp_full_match(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(regexp_replace(order_amount_raw, '\$', '', 'g'), '^\s+|\s+$', '', 'g') AS DECIMAL(18, 2)) END AS order_amount,
           c.segment, c.country, p.category, c.signup_date
    FROM latest o
    JOIN customers_raw c ON o.customer_id = c.customer_id
    JOIN products_raw p ON o.product_id = p.product_id
    WHERE o.status = 'COMPLETED'
)
SELECT order_date, region, category, channel,
       CAST(SUM(order_amount) AS DOUBLE) AS total_revenue,
       COUNT(order_id) AS order_count,
       COUNT(DISTINCT customer_id) AS distinct_customers
FROM enriched
GROUP BY order_date, region, category, channel
