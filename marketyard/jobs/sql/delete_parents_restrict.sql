WITH keys AS (
    SELECT *,
        EXISTS (FROM {{parts/parent_ids}} p WHERE p.parent = k.table_name AND p.value = k.row_key) AS known,
        (SELECT count(*) FROM {{parts/references}} r WHERE r.parent = k.table_name AND r.value = k.row_key)
            AS uses
    FROM (
        SELECT DISTINCT statement_id, table_name, row_key FROM row_changes
        WHERE operation = 'delete' AND table_name IN ('customers', 'products', 'sellers')
    ) k
)
SELECT statement_id, table_name, count(*) AS requested_keys, count(*) FILTER (known) AS known_keys,
    count(*) FILTER (known AND uses > 0) AS blocked_keys, sum(if(known, uses, 0))::BIGINT AS blocking_rows,
    blocked_keys > 0 AS refused
FROM keys
GROUP BY statement_id, table_name
