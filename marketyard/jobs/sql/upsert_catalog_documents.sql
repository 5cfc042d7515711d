SELECT key[1] AS product_id, feed_id, batch_no, updated_at, body
FROM {{parts/valid_documents}}
WHERE collection_name = 'product_catalog'
QUALIFY row_number() OVER (PARTITION BY key ORDER BY updated_at DESC, batch_no DESC, feed_id DESC) = 1
