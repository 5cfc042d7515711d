SELECT table_name, row_key, column_name
FROM (
    SELECT 'order_headers' AS table_name, order_id AS row_key,
        COLUMNS(['order_status', 'order_purchase_timestamp']) IS NULL
    FROM order_headers
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, order_id || '|' || order_item_id AS row_key,
        COLUMNS(['price', 'freight_value']) IS NULL
    FROM order_items
    UNION ALL BY NAME
    SELECT 'order_payments' AS table_name, order_id || '|' || payment_sequential AS row_key,
        COLUMNS(['payment_type', 'payment_value']) IS NULL
    FROM order_payments
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, review_id || '|' || order_id AS row_key,
        review_score IS NULL AS review_score
    FROM order_reviews
) UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
WHERE is_missing
