SELECT seller_id, sales_month, count(*) AS delivered_orders, count(*) FILTER (delay <= 0) AS on_time_orders,
    on_time_orders / delivered_orders AS on_time_share, avg(delay) FILTER (delay > 0) AS avg_days_late
FROM (
    SELECT DISTINCT order_id, seller_id, date_trunc('month', order_purchase_timestamp)::DATE AS sales_month,
        order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM order_headers JOIN order_items USING (order_id)
)
WHERE seller_id IS NOT NULL AND delay IS NOT NULL
GROUP BY seller_id, sales_month
