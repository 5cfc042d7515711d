-- Per row and column, the latest update that keeps the value forms and the core rules.
SELECT * FROM {{parts/typed_changes}}
WHERE operation = 'update' AND CASE
    WHEN table_name || '.' || column_name IN ('category_translation.product_category_name_english',
        'order_headers.order_status') THEN new_value IS NOT NULL
    WHEN table_name || '.' || column_name IN ('customers.customer_city', 'sellers.seller_city',
        'products.product_category_name') THEN true
    WHEN table_name || '.' || column_name IN ('customers.customer_state', 'sellers.seller_state')
        THEN new_value IS NULL OR length(new_value) <= 2
    WHEN table_name || '.' || column_name IN ('customers.customer_zip_code_prefix', 'sellers.seller_zip_code_prefix')
        THEN new_value IS NULL OR new_integer IS NOT NULL
    WHEN table_name = 'products' AND column_name IN ('product_name_lenght', 'product_description_lenght',
        'product_photos_qty', 'product_weight_g', 'product_length_cm', 'product_height_cm', 'product_width_cm')
        THEN new_value IS NULL OR new_integer >= 0
    WHEN table_name = 'order_headers' AND column_name = 'order_purchase_timestamp' THEN new_time IS NOT NULL
    WHEN table_name = 'order_headers' AND column_name IN ('order_approved_at', 'order_delivered_carrier_date',
        'order_delivered_customer_date', 'order_estimated_delivery_date')
        THEN new_value IS NULL OR new_time IS NOT NULL
END
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, column_name ORDER BY changed_at DESC, change_id DESC) = 1
