WITH mart_rows AS (
    SELECT 'sales_by_category_monthly' AS mart_name, orders_count, gross_sales AS amount
    FROM {{sales_by_category_monthly}}
    UNION ALL SELECT 'customer_segments', orders_count, total_payment_value FROM {{customer_segments}}
    UNION ALL
    SELECT 'seller_performance_monthly', orders_count, gross_sales FROM {{seller_performance_monthly}}
    UNION ALL SELECT 'geo_sales_summary', orders_count, total_payment_value FROM {{geo_sales_summary}}
)
SELECT mart_name, count(orders_count) AS row_count, coalesce(sum(orders_count), 0)::BIGINT AS orders_total,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_total
FROM unnest(
    ['sales_by_category_monthly', 'customer_segments', 'seller_performance_monthly', 'geo_sales_summary']
) names (mart_name)
LEFT JOIN mart_rows USING (mart_name)
GROUP BY ALL
