WITH counts AS (
    SELECT table_name, column_name, type, count(value) AS non_null_count, count(*) - count(value) AS null_count,
        10000 * null_count // count(*) AS hundredths, 2 * (10000 * null_count % count(*)) - count(*) AS past_half
    FROM {{parts/cells}}
    GROUP BY table_name, column_name, type
)
SELECT table_name, column_name,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'VARCHAR[]' THEN 'array<string>' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
    non_null_count, null_count,
    ((hundredths + (past_half > 0 OR past_half = 0 AND hundredths % 2 = 1)::INTEGER) * 0.01)::DECIMAL(5, 2)
        AS null_percent,
    CASE WHEN null_count > 0 THEN row_number() OVER (
        ORDER BY null_count = 0, null_percent DESC, table_name, column_name
    )::INTEGER END AS null_rank
FROM counts
