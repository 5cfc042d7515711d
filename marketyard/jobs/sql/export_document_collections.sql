SELECT 'product_catalog' AS collection_name, count(*) AS document_count, max(updated_at) AS last_updated_at
FROM {{build_product_catalog}}
UNION ALL SELECT 'customer_profiles', count(*), max(updated_at) FROM {{build_customer_profiles}}
UNION ALL SELECT 'seller_performance', count(*), max(updated_at) FROM {{build_seller_documents}}
UNION ALL SELECT 'geo_analytics', count(*), max(updated_at) FROM {{build_geo_analytics}}
UNION ALL SELECT 'review_documents', count(*), max(updated_at) FROM {{build_review_documents}}
