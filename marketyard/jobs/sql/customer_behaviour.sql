WITH bought AS (
    SELECT * FROM customers LEFT JOIN order_headers USING (customer_id)
), persons AS (
    SELECT customer_unique_id, count(DISTINCT customer_id) AS accounts_count, count(order_id) AS orders_count,
        max(order_purchase_timestamp) AS last_order_at
    FROM bought
    GROUP BY ALL
), paid AS (
    SELECT customer_unique_id, sum(payment_value) AS spend
    FROM bought JOIN order_payments USING (order_id)
    GROUP BY ALL
), scored AS (
    SELECT customer_unique_id, count(*) AS reviews, avg(review_score) AS avg_review_score
    FROM bought JOIN order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT customer_unique_id, accounts_count, orders_count, coalesce(spend, 0)::DECIMAL(22, 2) AS total_spend,
    last_order_at, (DATE '2019-03-01' - last_order_at::DATE)::INTEGER AS recency_days,
    coalesce(reviews, 0) AS review_count, avg_review_score
FROM persons LEFT JOIN paid USING (customer_unique_id) LEFT JOIN scored USING (customer_unique_id)
