SELECT seller_id, location, monthly_metrics, review_summary
FROM {{build_seller_documents}}
WHERE location.state = 'SP'
ORDER BY seller_id
LIMIT 20
