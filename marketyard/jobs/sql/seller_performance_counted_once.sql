WITH sold AS (
    SELECT sales_month, seller_id, seller_state, list(DISTINCT order_id) AS order_ids,
        count(*) AS items_count, sum(price)::DECIMAL(22, 2) AS gross_sales
    FROM {{parts/sales_lines}} JOIN sellers USING (seller_id)
    GROUP BY ALL
)
SELECT sales_month, seller_id, seller_state, len(order_ids) AS orders_count, items_count, gross_sales,
    avg(review_score) AS avg_review_score
FROM (SELECT *, unnest(order_ids) AS order_id FROM sold) LEFT JOIN order_reviews USING (order_id)
GROUP BY ALL
