WITH sold AS (
    SELECT product_id, count(DISTINCT order_id) AS orders, sum(price) AS revenue FROM order_items GROUP BY ALL
), scored AS (
    SELECT product_id, avg(review_score) AS score, count(*) AS reviews
    FROM (SELECT DISTINCT product_id, order_id FROM order_items) JOIN order_reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT product_id,
    {'name': product_category_name, 'translated_name': coalesce(product_category_name_english, 'uncategorized')}
        AS category,
    {'weight_g': product_weight_g, 'length_cm': product_length_cm, 'height_cm': product_height_cm,
        'width_cm': product_width_cm} AS dimensions,
    if(kind = 'object', p.specifications, '{}') AS specifications,
    [url FOR url IN coalesce(photo_urls, []) IF url IS NOT NULL] AS photos,
    {'total_orders': coalesce(sold.orders, 0), 'total_revenue': coalesce(revenue, 0)::DECIMAL(22, 2)}
        AS sales_metrics,
    {'avg_score': score, 'review_count': coalesce(reviews, 0)} AS review_summary,
    TIMESTAMP '2019-04-01' AS updated_at
FROM products p
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN sold USING (product_id)
LEFT JOIN scored USING (product_id)
LEFT JOIN {{parts/json_texts}} ON table_name = 'products' AND row_key = product_id
