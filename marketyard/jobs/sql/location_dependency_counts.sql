WITH wide AS {{orders_wide_extract}}
SELECT key_column, key_value, count(DISTINCT zip) AS zip_count, count(DISTINCT city) AS city_count,
    count(DISTINCT state) AS state_count
FROM (
    SELECT 'customer_id', customer_id, customer_zip_code_prefix, customer_city, customer_state FROM wide
    UNION ALL
    SELECT 'customer_unique_id', customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    FROM wide
    UNION ALL SELECT 'seller_id', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM wide
) addresses (key_column, key_value, zip, city, state)
WHERE key_value IS NOT NULL
GROUP BY ALL
