SELECT order_id, order_item_id, order_sk, product_sk, seller_sk, customer_sk, category_sk
FROM order_items
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY order_id) AS order_sk FROM order_headers) USING (order_id)
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY product_id) AS product_sk FROM products) USING (product_id)
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY seller_id) AS seller_sk FROM sellers) USING (seller_id)
LEFT JOIN (
    SELECT *, row_number() OVER (ORDER BY customer_id) AS customer_sk FROM customers
) USING (customer_id)
LEFT JOIN (
    SELECT *, row_number() OVER (ORDER BY product_category_name) AS category_sk FROM category_translation
) USING (product_category_name)
