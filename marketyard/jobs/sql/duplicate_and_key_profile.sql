WITH counts (table_name, key_column, row_count, distinct_rows, distinct_values) AS (
    SELECT 'category_translation', 'product_category_name', count(*), count(DISTINCT t),
        count(DISTINCT product_category_name)
    FROM category_translation t
    UNION ALL SELECT 'customers', 'customer_id', count(*), count(DISTINCT t), count(DISTINCT customer_id)
    FROM customers t
    UNION ALL SELECT 'sellers', 'seller_id', count(*), count(DISTINCT t), count(DISTINCT seller_id)
    FROM sellers t
    UNION ALL SELECT 'products', 'product_id', count(*), count(DISTINCT t), count(DISTINCT product_id)
    FROM products t
    UNION ALL SELECT 'order_headers', 'order_id', count(*), count(DISTINCT t), count(DISTINCT order_id)
    FROM order_headers t
    UNION ALL SELECT 'order_items', 'order_id', count(*), count(DISTINCT t), count(DISTINCT order_id)
    FROM order_items t
    UNION ALL SELECT 'order_payments', 'order_id', count(*), count(DISTINCT t), count(DISTINCT order_id)
    FROM order_payments t
    UNION ALL SELECT 'order_reviews', 'order_id', count(*), count(DISTINCT t), count(DISTINCT order_id)
    FROM order_reviews t
    UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', count(*), count(DISTINCT t),
        count(DISTINCT geolocation_zip_code_prefix)
    FROM geolocation t
)
SELECT table_name, row_count, row_count - distinct_rows AS duplicate_rows, key_column, distinct_values,
    row_count - distinct_values AS key_duplicates
FROM counts
