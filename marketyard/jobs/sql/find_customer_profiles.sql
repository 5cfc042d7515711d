SELECT customer_id, location.city, order_metrics.orders_count, payment_summary.total_payment_value
FROM {{build_customer_profiles}}
WHERE segment = 'high_value' AND location.state = 'SP'
