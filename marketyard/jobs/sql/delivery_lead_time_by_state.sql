SELECT customer_state, count(*) AS orders_count, count(*) FILTER (lead_days < 0) AS negative_count,
    avg(lead_days) AS mean_days, median(lead_days) AS median_days, max(lead_days) AS max_days
FROM (
    SELECT customer_state, epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS lead_days
    FROM order_headers LEFT JOIN customers USING (customer_id)
)
WHERE lead_days IS NOT NULL
GROUP BY ALL
