SELECT order_id, order_status,
    (count(*) FILTER (event = 'delivery_attempt' AND result = 'failed'))::INTEGER AS matching_events,
    count(*)::INTEGER AS total_events
FROM order_headers JOIN {{parts/lifecycle_events}} USING (order_id)
GROUP BY order_id, order_status
HAVING matching_events > 0
