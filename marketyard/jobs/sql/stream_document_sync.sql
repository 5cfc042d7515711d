SELECT feed_id, collection_name, array_to_string(key, '|') AS document_key, updated_at
FROM {{parts/valid_documents}}
QUALIFY row_number() OVER (
    PARTITION BY collection_name, key ORDER BY updated_at DESC, batch_no DESC, feed_id DESC
) = 1
