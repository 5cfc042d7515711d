SELECT customer_id, customer_unique_id, customer_state, count(DISTINCT order_id) AS orders_count,
    coalesce(sum(payment_value), 0)::DECIMAL(22, 2) AS total_payment_value,
    min(order_purchase_timestamp) AS first_order_at, max(order_purchase_timestamp) AS last_order_at,
    avg(review_score) AS avg_review_score,
    CASE WHEN total_payment_value >= 1000 THEN 'high_value' WHEN orders_count >= 3 THEN 'repeat_customer'
        ELSE 'standard' END AS customer_segment
FROM customers
LEFT JOIN order_headers USING (customer_id)
LEFT JOIN order_payments USING (order_id)
LEFT JOIN order_reviews USING (order_id)
GROUP BY customer_id, customer_unique_id, customer_state
