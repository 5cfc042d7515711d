SELECT *
FROM (
    SELECT 'customers' AS table_name, customer_id AS row_key, 'customer_state' AS column_name,
        customer_state AS bad_value
    FROM customers
    UNION ALL SELECT 'sellers', seller_id, 'seller_state', seller_state FROM sellers
    UNION ALL
    SELECT 'geolocation', geolocation_zip_code_prefix::VARCHAR, 'geolocation_state', geolocation_state
    FROM geolocation
)
WHERE length(bad_value) > 2
