SELECT customer_state, count(*) AS delivered_orders, count(*) FILTER (delay <= 0) AS on_time_orders,
    on_time_orders / delivered_orders AS on_time_share, avg(delay) FILTER (delay > 0) AS avg_days_late
FROM (
    SELECT customer_state, order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS delay
    FROM order_headers LEFT JOIN customers USING (customer_id)
)
WHERE delay IS NOT NULL
GROUP BY customer_state
