SELECT sales_month, seller_id, seller_state, count(DISTINCT order_id) AS orders_count,
    count(*) AS items_count, sum(price)::DECIMAL(22, 2) AS gross_sales, avg(review_score) AS avg_review_score
FROM {{parts/sales_lines}}
JOIN sellers USING (seller_id)
LEFT JOIN order_reviews USING (order_id)
GROUP BY ALL
