WITH entries AS (
    SELECT order_id, unnest(['purchased', 'approved', 'shipped', 'delivered']) AS event, unnest([
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date
    ]) AS happened
    FROM order_headers
    UNION ALL
    SELECT order_id, event, try_cast(at_text AS TIMESTAMP)
    FROM {{parts/lifecycle_events}}
    WHERE regexp_full_match(at_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND at_text >= '0001'
), timelines AS (
    SELECT order_id, list({'event': event, 'at': happened} ORDER BY happened, event) AS history
    FROM entries
    WHERE event IS NOT NULL AND happened IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT order_id, count(*) AS items, sum(price) AS sales, sum(freight_value) AS freight
    FROM order_items
    GROUP BY ALL
), paid AS (
    SELECT order_id, count(*) AS payments, sum(payment_value) AS total FROM order_payments GROUP BY ALL
)
SELECT order_id, customer_id, order_status, customer_state, coalesce(items, 0) AS items_count,
    coalesce(sales, 0)::DECIMAL(22, 2) AS gross_sales, coalesce(freight, 0)::DECIMAL(22, 2) AS freight_total,
    coalesce(payments, 0) AS payments_count, coalesce(total, 0)::DECIMAL(22, 2) AS total_payment_value,
    coalesce(history, []) AS timeline, TIMESTAMP '2019-04-01' AS updated_at
FROM order_headers
LEFT JOIN customers USING (customer_id)
LEFT JOIN sold USING (order_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN timelines USING (order_id)
