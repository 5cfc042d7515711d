WITH rules (determinant, pattern) AS (VALUES
    ('order_id', 'order_status|order_purchase_timestamp'),
    ('customer_id', 'customer_(unique_id|zip_code_prefix|city|state)'),
    ('product_id', 'product_(category_name|.*_(lenght|qty|g|cm))'),
    ('seller_id', 'seller_(zip_code_prefix|city|state)'),
    ('order_id+payment_sequential', 'payment_(type|installments|value)'),
    ('review_id', 'review_(score|comment_title|comment_message|creation_date|answer_timestamp)')
), cells AS (
    FROM (
        SELECT COLUMNS(*)::VARCHAR, MAP {
            'order_id': order_id, 'customer_id': customer_id, 'product_id': product_id, 'seller_id': seller_id,
            'order_id+payment_sequential': order_id || '|' || payment_sequential, 'review_id': review_id
        } AS keys
        FROM {{orders_wide_extract}}
    ) UNPIVOT INCLUDE NULLS (value FOR dependent_column IN (COLUMNS(* EXCLUDE (keys))))
), pairs AS (
    SELECT determinant, dependent_column
    FROM rules JOIN (SELECT DISTINCT dependent_column FROM cells) ON regexp_full_match(dependent_column, pattern)
), per_key AS (
    SELECT determinant, dependent_column, keys[determinant] AS key, count(DISTINCT value) AS versions
    FROM cells JOIN pairs USING (dependent_column)
    GROUP BY ALL
)
SELECT determinant, dependent_column, count(key) AS keys_checked,
    count(key) FILTER (versions > 1) AS violating_keys, violating_keys = 0 AS holds
FROM per_key
GROUP BY determinant, dependent_column
