-- Every JSON text with its kind. DuckDB also accepts NaN and trailing commas, which are ruled out here.
WITH texts AS (
    SELECT 'products' AS table_name, product_id AS row_key, specifications AS text FROM products
    UNION ALL SELECT 'order_headers', order_id, lifecycle FROM order_headers
    UNION ALL SELECT 'document_feed', feed_id::VARCHAR, body FROM document_feed
), checked AS (
    SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) THEN text END AS valid_text
    FROM texts
    WHERE text IS NOT NULL
)
SELECT table_name, row_key, valid_text,
    CASE
        WHEN valid_text IS NULL THEN 'invalid'
        WHEN json_type(valid_text) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(valid_text))
        WHEN json_type(valid_text) = 'VARCHAR' THEN 'string'
        ELSE 'number'
    END AS kind
FROM checked
