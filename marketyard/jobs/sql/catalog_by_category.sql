SELECT product_id, category, dimensions, review_summary, sales_metrics
FROM {{build_product_catalog}}
WHERE category.translated_name = 'computers_accessories'
ORDER BY product_id
LIMIT 20
