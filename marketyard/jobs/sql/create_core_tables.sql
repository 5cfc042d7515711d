WITH defaults AS (
    SELECT table_name, count(DISTINCT column_name)::INTEGER + 2 AS column_count, count(*) FILTER (
        column_name = 'specifications' AND value = '{}'
        OR column_name IN ('lifecycle', 'photo_urls') AND value = '[]'
        OR column_name IN ('specifications', 'lifecycle', 'photo_urls') AND value IS NULL
    ) AS default_cells
    FROM {{parts/cells}}
    GROUP BY ALL
)
SELECT table_name, row_count, column_count, default_cells, TIMESTAMP '2019-03-01' AS last_updated_at
FROM defaults JOIN {{duplicate_and_key_profile}} USING (table_name)
