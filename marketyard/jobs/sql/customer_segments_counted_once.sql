SELECT customer_id, customer_unique_id, location.state AS customer_state, order_metrics.orders_count,
    payment_summary.total_payment_value, order_metrics.first_order_at, order_metrics.last_order_at,
    avg_review_score, segment AS customer_segment
FROM {{build_customer_profiles}}
LEFT JOIN (
    SELECT customer_id, avg(review_score) AS avg_review_score
    FROM order_headers JOIN order_reviews USING (order_id)
    GROUP BY ALL
) USING (customer_id)
