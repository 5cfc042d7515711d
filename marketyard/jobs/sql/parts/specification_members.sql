-- The top-level members of valid specifications; of a repeated key, the last.
SELECT t.row_key AS product_id, m.key, m.type, m.value ->> '$' AS text
FROM {{parts/json_texts}} t, json_each(t.valid_text) m
WHERE t.table_name = 'products' AND t.kind = 'object'
QUALIFY row_number() OVER (PARTITION BY t.row_key, m.key ORDER BY m.id DESC) = 1
