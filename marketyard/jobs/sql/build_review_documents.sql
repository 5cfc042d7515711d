WITH baskets AS (
    SELECT order_id,
        list({'product_id': product_id, 'category': product_category_name} ORDER BY product_id) AS basket
    FROM (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL)
    LEFT JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT review_id, order_id, review_score, coalesce(basket, []) AS product_context,
    {'customer_id': customer_id, 'state': customer_state, 'city': customer_city} AS customer_context,
    {'title': review_comment_title, 'message': review_comment_message} AS comment,
    {'created_at': review_creation_date, 'answered_at': review_answer_timestamp} AS dates,
    TIMESTAMP '2019-04-01' AS updated_at
FROM order_reviews
JOIN order_headers USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN baskets USING (order_id)
WHERE review_score BETWEEN 1 AND 5
QUALIFY row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_score DESC,
        review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST
) = 1
