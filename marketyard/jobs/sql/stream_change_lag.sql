SELECT table_name, date_trunc('hour', changed_at) AS window_start, count(*) AS changes_count,
    count(*) FILTER (seconds > 3600) AS late_count, avg(seconds) AS avg_lag_seconds,
    max(seconds) AS max_lag_seconds
FROM (SELECT DISTINCT *, epoch(received_at - changed_at) AS seconds FROM row_changes)
GROUP BY ALL
