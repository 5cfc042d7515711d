SELECT table_name, row_key, column_name, value::DECIMAL(12, 2) AS bad_value
FROM (
    SELECT 'products' AS table_name, product_id AS row_key, COLUMNS('_(lenght|qty|g|cm)$') FROM products
    UNION ALL BY NAME
    SELECT 'order_items' AS table_name, order_id || '|' || order_item_id AS row_key, price, freight_value
    FROM order_items
    UNION ALL BY NAME
    SELECT 'order_payments' AS table_name, order_id || '|' || payment_sequential AS row_key,
        payment_installments, payment_value
    FROM order_payments
    UNION ALL BY NAME
    SELECT 'order_reviews' AS table_name, review_id || '|' || order_id AS row_key, review_score
    FROM order_reviews
) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_key))))
WHERE if(column_name = 'review_score', value NOT BETWEEN 1 AND 5, value < 0)
