SELECT order_id, coalesce(new_value, o.order_status) AS order_status, change_id AS last_change_id,
    changed_at AS last_changed_at
FROM order_headers o
LEFT JOIN row_changes ON table_name = 'order_headers' AND row_key = order_id AND operation = 'update'
    AND column_name = 'order_status' AND new_value IS NOT NULL
WHERE order_id NOT IN (
    SELECT row_key FROM row_changes WHERE table_name = 'order_headers' AND operation = 'delete'
)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
