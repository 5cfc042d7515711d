WITH spread AS (
    SELECT order_id, price, freight_value,
        unnest(['category', 'month', 'state', 'seller', 'product']) AS dimension,
        unnest([category_name, strftime(sales_month, '%Y-%m'), customer_state, seller_id, product_id])
            AS dimension_value
    FROM {{parts/sales_lines}} LEFT JOIN customers USING (customer_id)
)
SELECT dimension, dimension_value, count(DISTINCT order_id) AS orders_count, count(*) AS items_count,
    sum(price)::DECIMAL(22, 2) AS gross_sales, sum(freight_value)::DECIMAL(22, 2) AS freight_total,
    sum(price + freight_value)::DECIMAL(22, 2) AS total_value
FROM spread
GROUP BY ALL
