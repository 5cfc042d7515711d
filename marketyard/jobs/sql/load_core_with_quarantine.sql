WITH parents AS {{parts/parent_outcomes}}, loaded_orders AS (
    SELECT id FROM parents WHERE table_name = 'order_headers' AND outcome = 'loaded'
)
SELECT table_name, outcome, count(*) AS row_count
FROM (
    SELECT table_name, outcome FROM parents
    UNION ALL SELECT 'order_items', outcome FROM {{parts/item_outcomes}}
    UNION ALL
    SELECT 'order_payments', CASE
        WHEN row_number() OVER (PARTITION BY p) > 1 THEN 'copy'
        WHEN payment_type IS NULL OR payment_value IS NULL THEN 'missing'
        WHEN payment_installments < 0 OR payment_value < 0 THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY order_id, payment_sequential) > count(*) OVER (PARTITION BY p)
            THEN 'conflict'
        WHEN order_id NOT IN (FROM loaded_orders) THEN 'orphan'
        ELSE 'loaded' END
    FROM order_payments p
    UNION ALL
    SELECT 'order_reviews', CASE
        WHEN row_number() OVER (PARTITION BY r) > 1 THEN 'copy'
        WHEN review_score IS NULL THEN 'missing'
        WHEN review_score NOT BETWEEN 1 AND 5 THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY review_id, order_id) > count(*) OVER (PARTITION BY r) THEN 'conflict'
        WHEN order_id NOT IN (FROM loaded_orders) THEN 'orphan'
        ELSE 'loaded' END
    FROM order_reviews r
    UNION ALL
    SELECT 'geolocation', CASE
        WHEN row_number() OVER (PARTITION BY g) > 1 THEN 'copy'
        WHEN length(geolocation_state) > 2 THEN 'invalid'
        ELSE 'loaded' END
    FROM geolocation g
)
GROUP BY ALL
