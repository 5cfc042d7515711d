WITH sources AS (
    SELECT product_id, coalesce(max(changed_at), TIMESTAMP '2019-03-01') AS source_updated_at
    FROM products
    LEFT JOIN row_changes ON table_name = 'products' AND operation = 'update' AND row_key = product_id
    GROUP BY ALL
), newest AS (
    SELECT product_id, updated_at AS document_updated_at FROM {{upsert_catalog_documents}}
)
SELECT product_id, source_updated_at, document_updated_at,
    CASE WHEN document_updated_at IS NULL THEN 'missing' WHEN source_updated_at IS NULL THEN 'orphan'
        WHEN document_updated_at < source_updated_at THEN 'stale' ELSE 'fresh' END AS freshness,
    CASE freshness WHEN 'fresh' THEN 0
        WHEN 'stale' THEN (epoch_us(source_updated_at) - epoch_us(document_updated_at)) // 1000000
    END AS lag_seconds
FROM sources FULL JOIN newest USING (product_id)
