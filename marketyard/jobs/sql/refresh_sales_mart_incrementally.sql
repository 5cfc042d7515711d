WITH changes AS (
    SELECT * FROM {{parts/typed_changes}} WHERE table_name = 'order_headers'
), corrections AS (
    SELECT row_key AS order_id, date_trunc('month', new_time)::DATE AS new_month
    FROM changes
    WHERE operation = 'update' AND column_name = 'order_purchase_timestamp' AND new_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT coalesce(new_month, l.sales_month) AS sales_month, category_name,
    count(DISTINCT order_id) AS orders_count, count(*) AS items_count,
    sum(price)::DECIMAL(22, 2) AS gross_sales, sum(freight_value)::DECIMAL(22, 2) AS freight_total,
    sum(price + freight_value)::DECIMAL(22, 2) AS total_value
FROM {{parts/sales_lines}} l LEFT JOIN corrections USING (order_id)
WHERE order_id NOT IN (SELECT row_key FROM changes WHERE operation = 'delete')
GROUP BY 1, 2
