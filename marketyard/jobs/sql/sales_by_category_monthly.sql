SELECT sales_month, category_name, count(DISTINCT order_id) AS orders_count, count(*) AS items_count,
    sum(price)::DECIMAL(22, 2) AS gross_sales, sum(freight_value)::DECIMAL(22, 2) AS freight_total,
    sum(price + freight_value)::DECIMAL(22, 2) AS total_value
FROM {{parts/sales_lines}}
GROUP BY ALL
