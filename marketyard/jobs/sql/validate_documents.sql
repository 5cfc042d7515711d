WITH listed (collection_name, kind, presence, paths) AS (VALUES
    ('product_catalog', 'string', 'required', ['product_id']),
    ('product_catalog', 'object', 'optional',
        ['category', 'dimensions', 'specifications', 'sales_metrics', 'review_summary']),
    ('product_catalog', 'string', 'nullable', ['category.name', 'category.translated_name']),
    ('product_catalog', 'number', 'nullable',
        ['dimensions.weight_g', 'dimensions.length_cm', 'dimensions.height_cm', 'dimensions.width_cm']),
    ('product_catalog', 'strings', 'optional', ['photos']),
    ('customer_profiles', 'string', 'required', ['customer_id']),
    ('customer_profiles', 'string', 'nullable', ['customer_unique_id', 'segment']),
    ('customer_profiles', 'object', 'optional',
        ['location', 'order_metrics', 'payment_summary', 'review_summary']),
    ('seller_performance', 'string', 'required', ['seller_id']),
    ('seller_performance', 'object', 'optional', ['location', 'review_summary']),
    ('seller_performance', 'objects', 'optional', ['monthly_metrics']),
    ('geo_analytics', 'string', 'required', ['geo_key']),
    ('geo_analytics', 'string', 'nullable', ['state', 'city']),
    ('geo_analytics', 'object', 'optional', ['sales_metrics', 'customer_metrics', 'seller_metrics']),
    ('review_documents', 'string', 'required', ['review_id', 'order_id']),
    ('review_documents', 'score', 'required', ['review_score']),
    ('review_documents', 'object', 'optional', ['comment', 'customer_context', 'dates']),
    ('review_documents', 'string', 'nullable', ['comment.title', 'comment.message']),
    ('review_documents', 'objects', 'optional', ['product_context'])
), rules AS (
    SELECT collection_name, kind, presence, unnest(paths) AS field_path FROM listed
    UNION SELECT collection_name, 'date', 'required', 'updated_at' FROM listed
), bodies AS (
    SELECT feed_id, collection_name, kind = 'object' AS is_object
    FROM document_feed JOIN {{parts/json_texts}} ON table_name = 'document_feed' AND row_key = feed_id::VARCHAR
    WHERE collection_name IN (SELECT collection_name FROM listed)
), findings AS (
    SELECT b.feed_id, field_path, collection_name, CASE
        WHEN type IS NULL THEN if(presence = 'required', 'missing', NULL)
        WHEN type = 'NULL' AND presence = 'nullable' THEN NULL
        WHEN NOT CASE kind
            WHEN 'string' THEN type = 'VARCHAR'
            WHEN 'number' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'score' THEN type IN ('BIGINT', 'UBIGINT') AND try_cast(value AS INTEGER) IS NOT NULL
            WHEN 'object' THEN type = 'OBJECT'
            WHEN 'strings' THEN type = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))
            WHEN 'objects' THEN type = 'ARRAY' AND list_has_all(['OBJECT'], json_type(value, '$[*]'))
            WHEN 'date' THEN b.feed_id IN (SELECT feed_id FROM {{parts/document_times}})
        END THEN 'type'
        WHEN kind = 'score' AND try_cast(value AS INTEGER) NOT BETWEEN 1 AND 5 THEN 'range'
    END AS problem
    FROM bodies b
    JOIN rules USING (collection_name)
    LEFT JOIN {{parts/document_members}} m ON m.feed_id = b.feed_id AND steps = string_split(field_path, '.')
    WHERE is_object
)
SELECT * FROM findings WHERE problem IS NOT NULL
UNION ALL SELECT feed_id, '$', collection_name, 'not_object' FROM bodies WHERE NOT is_object
