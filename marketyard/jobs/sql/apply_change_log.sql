WITH given AS (
    SELECT 'category_translation' AS table_name, product_category_name AS row_key FROM category_translation
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'sellers', seller_id FROM sellers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'order_headers', order_id FROM order_headers
), updates AS MATERIALIZED {{parts/winning_updates}}, deletes AS (
    SELECT * FROM row_changes SEMI JOIN given USING (table_name, row_key) WHERE operation = 'delete'
), order_references AS (
    SELECT table_name, row_key
    FROM (
        SELECT order_id, 'customers' AS table_name, customer_id AS row_key FROM order_headers
        UNION ALL SELECT order_id, 'products', product_id FROM order_items
        UNION ALL SELECT order_id, 'sellers', seller_id FROM order_items
        UNION ALL SELECT order_id, 'order_headers', order_id FROM order_items
        UNION ALL SELECT order_id, 'order_headers', order_id FROM order_payments
        UNION ALL SELECT order_id, 'order_headers', order_id FROM order_reviews
    )
    WHERE order_id NOT IN (SELECT d.row_key FROM deletes d WHERE d.table_name = 'order_headers')
), refused AS (
    SELECT * FROM deletes SEMI JOIN order_references USING (table_name, row_key)
), remaining AS (
    SELECT * FROM given
    ANTI JOIN (FROM deletes ANTI JOIN refused USING (table_name, statement_id)) USING (table_name, row_key)
), latest_rekeys AS (
    SELECT table_name, row_key, new_value FROM row_changes SEMI JOIN remaining USING (table_name, row_key)
    WHERE table_name = 'products' AND operation = 'rekey'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY changed_at DESC, change_id DESC) = 1
), rekeys AS (
    SELECT * FROM latest_rekeys
    WHERE new_value NOT IN (SELECT r.row_key FROM remaining r WHERE r.table_name = 'products')
    QUALIFY count(*) OVER (PARTITION BY new_value) = 1
), final_keys AS (
    SELECT table_name, row_key, coalesce(new_value, row_key) AS key_after
    FROM remaining LEFT JOIN rekeys USING (table_name, row_key)
), referring AS (
    SELECT table_name, coalesce(new_value, row_key) AS key_after, count(*) AS referring_rows
    FROM order_references LEFT JOIN rekeys USING (table_name, row_key)
    GROUP BY ALL
    UNION ALL
    SELECT 'category_translation', if(u.row_key IS NULL, product_category_name, u.new_value), count(*)
    FROM products
    SEMI JOIN remaining r ON r.table_name = 'products' AND r.row_key = product_id
    LEFT JOIN updates u ON u.row_key = product_id AND u.column_name = 'product_category_name'
    GROUP BY ALL
), applied AS (
    SELECT table_name, row_key, list(change_id ORDER BY change_id) AS ids FROM updates GROUP BY ALL
)
SELECT table_name, row_key, key_after, coalesce(ids, []) AS applied_updates,
    coalesce(referring_rows, 0) AS referring_rows
FROM given
LEFT JOIN final_keys USING (table_name, row_key)
LEFT JOIN applied USING (table_name, row_key)
LEFT JOIN referring USING (table_name, key_after)
