-- The valid documents of the feed, with their key values and time.
WITH key_fields (collection_name, place, field) AS (VALUES
    ('product_catalog', 1, 'product_id'), ('customer_profiles', 1, 'customer_id'),
    ('seller_performance', 1, 'seller_id'), ('geo_analytics', 1, 'geo_key'),
    ('review_documents', 1, 'review_id'), ('review_documents', 2, 'order_id')
)
SELECT feed_id, batch_no, collection_name, body, updated_at, list(value ->> '$' ORDER BY place) AS key
FROM document_feed
JOIN key_fields USING (collection_name)
JOIN {{parts/document_members}} USING (feed_id)
JOIN {{parts/document_times}} USING (feed_id)
WHERE steps = [field] AND feed_id NOT IN (SELECT feed_id FROM {{validate_documents}})
GROUP BY ALL
