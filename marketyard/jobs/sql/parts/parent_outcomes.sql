-- What a load makes of each row of the five tables whose ID is unique in an extract.
WITH kinds AS {{parts/json_texts}}
SELECT 'category_translation' AS table_name, product_category_name AS id, 'loaded' AS outcome
FROM category_translation
UNION ALL SELECT 'customers', customer_id, if(length(customer_state) > 2, 'invalid', 'loaded') FROM customers
UNION ALL SELECT 'sellers', seller_id, if(length(seller_state) > 2, 'invalid', 'loaded') FROM sellers
UNION ALL
SELECT 'products', product_id, if(kind <> 'object' OR least(
    product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
    product_length_cm, product_height_cm, product_width_cm) < 0, 'invalid', 'loaded')
FROM products LEFT JOIN kinds ON table_name = 'products' AND row_key = product_id
UNION ALL
SELECT 'order_headers', order_id, CASE
    WHEN order_status IS NULL OR order_purchase_timestamp IS NULL THEN 'missing'
    WHEN kind NOT IN ('array', 'object') THEN 'invalid'
    WHEN c.customer_id IS NULL OR length(customer_state) > 2 THEN 'orphan'
    ELSE 'loaded' END
FROM order_headers o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN kinds ON table_name = 'order_headers' AND row_key = order_id
