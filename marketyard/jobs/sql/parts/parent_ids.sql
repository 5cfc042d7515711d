-- The IDs of every table that others point at.
SELECT 'customers' AS parent, customer_id AS value FROM customers
UNION ALL SELECT 'order_headers', order_id FROM order_headers
UNION ALL SELECT 'products', product_id FROM products
UNION ALL SELECT 'sellers', seller_id FROM sellers
UNION ALL SELECT 'category_translation', product_category_name FROM category_translation
