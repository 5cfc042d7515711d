SELECT table_name AS from_table, column_name AS from_column, r.parent AS to_table, column_name AS to_column,
    count(DISTINCT r.value) AS source_values,
    (SELECT count(*) FROM {{parts/parent_ids}} t WHERE t.parent = r.parent) AS target_values,
    count(DISTINCT r.value) FILTER (p.value IS NULL) AS orphan_values
FROM {{parts/references}} r LEFT JOIN {{parts/parent_ids}} p ON p.parent = r.parent AND p.value = r.value
GROUP BY table_name, column_name, r.parent
