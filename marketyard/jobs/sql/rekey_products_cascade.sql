WITH latest AS (
    SELECT row_key, new_value
    FROM row_changes
    WHERE table_name = 'products' AND operation = 'rekey' AND row_key IN (SELECT product_id FROM products)
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY changed_at DESC, change_id DESC) = 1
), applied AS (
    SELECT * FROM latest
    WHERE new_value IS NOT NULL AND new_value NOT IN (SELECT product_id FROM products)
    QUALIFY count(*) OVER (PARTITION BY new_value) = 1
)
SELECT order_id, order_item_id, coalesce(new_value, i.product_id) AS product_id,
    row_key AS previous_product_id,
    if(row_key IS NULL, TIMESTAMP '2019-03-01', TIMESTAMP '2019-04-01') AS updated_at
FROM order_items i LEFT JOIN applied ON row_key = i.product_id
