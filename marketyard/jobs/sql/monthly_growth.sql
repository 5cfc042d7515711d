WITH dated AS (
    SELECT 'order_headers' AS table_name, date_trunc('month', order_purchase_timestamp)::DATE AS sales_month
    FROM order_headers
    UNION ALL SELECT 'order_items', sales_month FROM {{parts/sales_lines}}
), months AS (
    SELECT unnest(generate_series(min(sales_month), max(sales_month), INTERVAL 1 MONTH))::DATE AS sales_month
    FROM dated
), counts AS (
    SELECT table_name, sales_month, count(dated.table_name) AS row_count
    FROM (SELECT unnest(['order_headers', 'order_items']) AS table_name, sales_month FROM months)
    LEFT JOIN dated USING (table_name, sales_month)
    GROUP BY ALL
)
SELECT *, row_count - lag(row_count) OVER series AS row_change,
    (row_count - lag(row_count) OVER series) / nullif(lag(row_count) OVER series, 0) AS growth_rate,
    (sum(row_count) OVER series)::BIGINT AS running_total
FROM counts
WINDOW series AS (PARTITION BY table_name ORDER BY sales_month)
