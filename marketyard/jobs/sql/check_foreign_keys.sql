SELECT table_name, column_name, row_key, value AS missing_value
FROM {{parts/references}} ANTI JOIN {{parts/parent_ids}} USING (parent, value)
WHERE value IS NOT NULL
