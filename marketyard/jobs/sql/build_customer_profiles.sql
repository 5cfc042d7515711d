WITH ordered AS (
    SELECT customer_id, count(*) AS orders_count, min(order_purchase_timestamp) AS earliest,
        max(order_purchase_timestamp) AS latest
    FROM order_headers
    GROUP BY ALL
), paid AS (
    SELECT customer_id, sum(payment_value) AS total, count(*) AS payments
    FROM order_headers JOIN order_payments USING (order_id)
    GROUP BY ALL
), scored AS (
    SELECT customer_id, avg(review_score) AS score, count(*) AS reviews
    FROM order_headers JOIN order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT customer_id, customer_unique_id,
    {'state': customer_state, 'city': customer_city, 'zip_code_prefix': customer_zip_code_prefix} AS location,
    {'orders_count': coalesce(orders_count, 0), 'first_order_at': earliest, 'last_order_at': latest}
        AS order_metrics,
    {'total_payment_value': coalesce(total, 0)::DECIMAL(22, 2), 'payments_count': coalesce(payments, 0)}
        AS payment_summary,
    {'avg_score': score, 'review_count': coalesce(reviews, 0)} AS review_summary,
    CASE WHEN total >= 1000 THEN 'high_value' WHEN orders_count >= 3 THEN 'repeat_customer' ELSE 'standard' END
        AS segment,
    TIMESTAMP '2019-04-01' AS updated_at
FROM customers
LEFT JOIN ordered USING (customer_id)
LEFT JOIN paid USING (customer_id)
LEFT JOIN scored USING (customer_id)
