WITH parts AS (
    SELECT order_id, 'order' AS part FROM order_headers
    UNION ALL BY NAME SELECT order_id, 'item' AS part, price FROM order_items
    UNION ALL BY NAME SELECT order_id, 'payment' AS part, payment_value FROM order_payments
    UNION ALL BY NAME SELECT order_id, 'review' AS part FROM order_reviews
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sales_month,
    count(*) FILTER (part = 'order') AS orders_count, count(*) FILTER (part = 'item') AS items_count,
    count(*) FILTER (part = 'payment') AS payments_count, count(*) FILTER (part = 'review') AS reviews_count,
    coalesce(sum(price), 0)::DECIMAL(22, 2) AS gross_sales,
    coalesce(sum(payment_value), 0)::DECIMAL(22, 2) AS total_payment_value
FROM parts LEFT JOIN order_headers USING (order_id)
GROUP BY ALL
