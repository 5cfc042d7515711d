-- The key value of every row under each candidate distribution key.
WITH named AS (
    SELECT *, coalesce(product_category_name_english, 'uncategorized') AS translated
    FROM products LEFT JOIN category_translation USING (product_category_name)
)
SELECT 'product_category' AS candidate, [product_category_name] AS key FROM products
UNION ALL SELECT 'product_translated', [translated] FROM named
UNION ALL SELECT 'product_id', [product_id] FROM products
UNION ALL SELECT 'product_translated_and_id', [translated, product_id] FROM named
UNION ALL
SELECT 'item_category', [product_category_name] FROM order_items LEFT JOIN products USING (product_id)
UNION ALL SELECT 'item_seller', [seller_id] FROM order_items
UNION ALL SELECT 'seller_state', [seller_state] FROM sellers
UNION ALL SELECT 'seller_state_and_id', [seller_state, seller_id] FROM sellers
