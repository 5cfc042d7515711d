WITH mart AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sales_month,
        coalesce(product_category_name_english, 'unknown') AS category_name,
        count(DISTINCT order_id) AS orders_count, count(*) AS items_count,
        sum(price)::DECIMAL(22, 2) AS gross_sales, sum(freight_value)::DECIMAL(22, 2) AS freight_total,
        sum(price + freight_value)::DECIMAL(22, 2) AS total_value
    FROM {{parts/item_outcomes}}
    JOIN order_headers USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN category_translation USING (product_category_name)
    WHERE outcome = 'loaded'
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY sales_month DESC, gross_sales DESC, category_name) AS position, *
FROM mart
