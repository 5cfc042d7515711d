-- The members of object bodies and of the objects directly inside them; of a repeated key, the last.
WITH outer_members AS (
    SELECT t.row_key::BIGINT AS feed_id, m.key, m.type, m.value
    FROM {{parts/json_texts}} t, json_each(t.valid_text) m
    WHERE t.table_name = 'document_feed' AND t.kind = 'object'
    QUALIFY row_number() OVER (PARTITION BY t.row_key, m.key ORDER BY m.id DESC) = 1
)
SELECT feed_id, [key] AS steps, type, value FROM outer_members
UNION ALL
SELECT o.feed_id, [o.key, m.key], m.type, m.value
FROM outer_members o, json_each(o.value) m
WHERE o.type = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY o.feed_id, o.key, m.key ORDER BY m.id DESC) = 1
