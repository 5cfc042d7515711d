WITH chosen AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_city AS geo_city,
        geolocation_state AS geo_state, geolocation_lat AS lat, geolocation_lng AS lng
    FROM {{clean_geolocation}}
    WHERE points_count > 0
    QUALIFY row_number() OVER (
        PARTITION BY zip_code_prefix ORDER BY points_count DESC, geo_city NULLS LAST, geo_state NULLS LAST
    ) = 1
)
SELECT *
FROM (
    SELECT 'customer' AS party, customer_id AS party_id, customer_zip_code_prefix AS zip_code_prefix
    FROM customers
    UNION ALL SELECT 'seller', seller_id, seller_zip_code_prefix FROM sellers
)
LEFT JOIN chosen USING (zip_code_prefix)
