WITH accepted AS (
    SELECT * FROM {{parts/typed_changes}}
    WHERE table_name = 'customers' AND operation = 'update' AND row_key IN (SELECT customer_id FROM customers)
        AND CASE column_name
            WHEN 'customer_zip_code_prefix' THEN new_value IS NULL OR new_integer IS NOT NULL
            WHEN 'customer_city' THEN true
            WHEN 'customer_state' THEN new_value IS NULL OR length(new_value) <= 2
        END
), versions AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (customer_id))))
    UNION ALL BY NAME SELECT row_key AS customer_id, * FROM accepted
), cells AS (
    SELECT customer_id, column_name, count(change_id) AS changes, max(changed_at) AS changed_at,
        first(new_value ORDER BY changed_at DESC NULLS LAST, change_id DESC) AS value
    FROM versions
    GROUP BY ALL
), updated AS (
    SELECT customer_id, map(list(column_name), list(value)) AS cell, sum(changes)::BIGINT AS changes_accepted,
        coalesce(max(changed_at), TIMESTAMP '2019-03-01') AS updated_at
    FROM cells
    GROUP BY ALL
)
SELECT customer_id, cell['customer_zip_code_prefix']::BIGINT AS customer_zip_code_prefix,
    cell['customer_city'] AS customer_city, cell['customer_state'] AS customer_state,
    changes_accepted, updated_at
FROM updated
