-- Every reference of a child row, with the parent table that it points at.
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, order_id AS row_key,
    customer_id AS value, 'customers' AS parent
FROM order_headers
UNION ALL SELECT 'order_items', 'order_id', order_id || '|' || order_item_id, order_id, 'order_headers'
FROM order_items
UNION ALL SELECT 'order_items', 'product_id', order_id || '|' || order_item_id, product_id, 'products'
FROM order_items
UNION ALL SELECT 'order_items', 'seller_id', order_id || '|' || order_item_id, seller_id, 'sellers'
FROM order_items
UNION ALL
SELECT 'order_payments', 'order_id', order_id || '|' || payment_sequential, order_id, 'order_headers'
FROM order_payments
UNION ALL SELECT 'order_reviews', 'order_id', review_id || '|' || order_id, order_id, 'order_headers'
FROM order_reviews
UNION ALL
SELECT 'products', 'product_category_name', product_id, product_category_name, 'category_translation'
FROM products
