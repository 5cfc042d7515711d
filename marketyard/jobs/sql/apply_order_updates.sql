WITH accepted AS (
    SELECT * FROM {{parts/typed_changes}}
    SEMI JOIN order_headers ON order_id = row_key
    WHERE table_name = 'order_headers' AND operation = 'update' AND CASE
        WHEN column_name = 'order_status' THEN new_value IS NOT NULL
        WHEN column_name = 'order_purchase_timestamp' THEN new_time IS NOT NULL
        WHEN column_name IN ('order_approved_at', 'order_delivered_carrier_date',
            'order_delivered_customer_date', 'order_estimated_delivery_date')
            THEN new_value IS NULL OR new_time IS NOT NULL
    END
), versions AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (order_id))))
    UNION ALL BY NAME SELECT row_key AS order_id, * FROM accepted
), cells AS (
    SELECT order_id, column_name, first(new_value ORDER BY changed_at DESC NULLS LAST, change_id DESC) AS value,
        count(change_id) AS changes, max(changed_at) AS changed_at
    FROM versions
    GROUP BY ALL
), updated AS (
    SELECT order_id, map(list(column_name), list(value)) AS cell, sum(changes)::BIGINT AS changes_accepted,
        coalesce(max(changed_at), TIMESTAMP '2019-03-01') AS updated_at
    FROM cells
    GROUP BY ALL
)
SELECT order_id, cell['order_status'] AS order_status,
    cell['order_purchase_timestamp']::TIMESTAMP AS order_purchase_timestamp,
    cell['order_approved_at']::TIMESTAMP AS order_approved_at,
    cell['order_delivered_carrier_date']::TIMESTAMP AS order_delivered_carrier_date,
    cell['order_delivered_customer_date']::TIMESTAMP AS order_delivered_customer_date,
    cell['order_estimated_delivery_date']::TIMESTAMP AS order_estimated_delivery_date,
    changes_accepted, updated_at
FROM updated
