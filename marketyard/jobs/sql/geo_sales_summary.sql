SELECT customer_state, customer_city, date_trunc('month', order_purchase_timestamp)::DATE AS sales_month,
    count(DISTINCT order_id) AS orders_count,
    coalesce(sum(payment_value), 0)::DECIMAL(22, 2) AS total_payment_value
FROM order_headers JOIN customers USING (customer_id) LEFT JOIN order_payments USING (order_id)
GROUP BY ALL
