WITH lines AS {{parts/sales_lines}}, scores AS (
    SELECT seller_id, sales_month, review_score
    FROM (SELECT DISTINCT seller_id, sales_month, order_id FROM lines) JOIN order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
), months AS (
    SELECT seller_id, sales_month, {
        'sales_month': sales_month, 'orders_count': count(DISTINCT order_id), 'items_count': count(*),
        'gross_sales': coalesce(sum(price), 0)::DECIMAL(22, 2),
        'avg_review_score': (
            SELECT avg(review_score) FROM scores s
            WHERE s.seller_id = l.seller_id AND s.sales_month IS NOT DISTINCT FROM l.sales_month
        )
    } AS metrics
    FROM lines l
    GROUP BY seller_id, sales_month
)
SELECT seller_id,
    {'state': seller_state, 'city': seller_city, 'zip_code_prefix': seller_zip_code_prefix} AS location,
    coalesce(series, []) AS monthly_metrics,
    {'avg_score': score, 'review_count': coalesce(reviews, 0)} AS review_summary,
    TIMESTAMP '2019-04-01' AS updated_at
FROM sellers
LEFT JOIN (
    SELECT seller_id, list(metrics ORDER BY sales_month NULLS LAST) AS series FROM months GROUP BY ALL
) USING (seller_id)
LEFT JOIN (
    SELECT seller_id, avg(review_score) AS score, count(*) AS reviews FROM scores GROUP BY ALL
) USING (seller_id)
