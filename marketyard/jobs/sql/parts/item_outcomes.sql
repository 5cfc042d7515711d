-- What a load makes of each item row.
WITH loaded AS (SELECT * FROM {{parts/parent_outcomes}} WHERE outcome = 'loaded')
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY i) > 1 THEN 'copy'
    WHEN price IS NULL OR freight_value IS NULL THEN 'missing'
    WHEN price < 0 OR freight_value < 0 THEN 'invalid'
    WHEN count(*) OVER (PARTITION BY order_id, order_item_id) > count(*) OVER (PARTITION BY i) THEN 'conflict'
    WHEN order_id NOT IN (SELECT id FROM loaded WHERE table_name = 'order_headers')
        OR product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM loaded WHERE table_name = 'products')
        OR seller_id IS NOT NULL AND seller_id NOT IN (SELECT id FROM loaded WHERE table_name = 'sellers')
        THEN 'orphan'
    ELSE 'loaded' END AS outcome
FROM order_items i
