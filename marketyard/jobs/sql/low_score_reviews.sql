SELECT review_id, order_id, review_score, comment, product_context
FROM {{build_review_documents}}
WHERE review_score <= 2
ORDER BY review_id, order_id
LIMIT 20
