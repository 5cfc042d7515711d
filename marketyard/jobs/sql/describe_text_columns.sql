WITH counts AS (
    SELECT table_name, column_name, if(type = 'TIMESTAMP', left(value, 19), value) AS text, count(value) AS uses
    FROM {{parts/cells}}
    WHERE type IN ('VARCHAR', 'TIMESTAMP')
    GROUP BY ALL
)
SELECT table_name, column_name, sum(uses)::BIGINT AS value_count, count(text) AS unique_count,
    first(text ORDER BY uses DESC, text) AS top_value, nullif(max(uses), 0) AS top_count
FROM counts
GROUP BY ALL
