WITH built_keys AS (
    SELECT 'product_catalog' AS collection_name, [product_id] AS key FROM products
    UNION SELECT 'customer_profiles', [customer_id] FROM customers
    UNION SELECT 'seller_performance', [seller_id] FROM sellers
    UNION SELECT 'geo_analytics', [geo_key] FROM {{build_geo_analytics}}
    UNION SELECT 'review_documents', [review_id, order_id] FROM {{build_review_documents}}
), keys AS (
    SELECT collection_name, b.key AS built_key, s.key AS stored_key
    FROM built_keys b
    FULL JOIN (SELECT DISTINCT collection_name, key FROM {{parts/valid_documents}}) s
        USING (collection_name, key)
)
SELECT collection_name, count(built_key) AS built,
    count(built_key) FILTER (stored_key IS NULL) AS inserted,
    count(built_key) FILTER (stored_key IS NOT NULL) AS replaced,
    count(stored_key) FILTER (built_key IS NULL) AS untouched,
    count(coalesce(built_key, stored_key)) AS stored_after
FROM unnest(
    ['product_catalog', 'customer_profiles', 'seller_performance', 'geo_analytics', 'review_documents']
) names (collection_name)
LEFT JOIN keys USING (collection_name)
GROUP BY ALL
