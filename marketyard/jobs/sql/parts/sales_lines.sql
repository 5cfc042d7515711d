-- The items of known orders with their month, category and customer.
SELECT i.*, o.customer_id, date_trunc('month', order_purchase_timestamp)::DATE AS sales_month,
    coalesce(product_category_name_english, 'unknown') AS category_name
FROM order_items i
JOIN order_headers o USING (order_id)
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
