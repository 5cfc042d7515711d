SELECT *, count(*) AS documents_count
FROM (
    SELECT 'product_catalog' AS collection_name, 'category.translated_name' AS lookup_field,
        category.translated_name AS lookup_value
    FROM {{build_product_catalog}}
    UNION ALL SELECT 'customer_profiles', 'location.state', location.state FROM {{build_customer_profiles}}
    UNION ALL SELECT 'customer_profiles', 'segment', segment FROM {{build_customer_profiles}}
    UNION ALL SELECT 'seller_performance', 'location.state', seller_state FROM sellers
    UNION ALL SELECT 'geo_analytics', 'state', max(state) FROM {{build_geo_analytics}} GROUP BY geo_key
    UNION ALL SELECT 'review_documents', 'review_score', review_score::VARCHAR FROM {{build_review_documents}}
)
GROUP BY ALL
