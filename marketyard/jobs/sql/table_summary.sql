SELECT table_name, row_count, count(*)::INTEGER AS column_count,
    list(column_name ORDER BY ordinal_position) AS column_names
FROM {{duplicate_and_key_profile}} JOIN information_schema.columns USING (table_name)
GROUP BY ALL
