WITH all_rows AS (
    SELECT *, order_id IN (
        SELECT o.order_id FROM order_headers o JOIN row_changes ON row_key = o.order_id
        WHERE table_name = 'order_headers' AND operation = 'delete'
    ) AS deleted
    FROM (
        SELECT order_id, 'header' AS kind FROM order_headers
        UNION ALL SELECT order_id, 'item' FROM order_items
        UNION ALL SELECT order_id, 'payment' FROM order_payments
        UNION ALL SELECT order_id, 'review' FROM order_reviews
    )
)
SELECT order_id, deleted, count(*) FILTER (kind = 'header' AND NOT deleted) AS header_rows,
    count(*) FILTER (kind = 'item' AND NOT deleted) AS item_rows,
    count(*) FILTER (kind = 'payment' AND NOT deleted) AS payment_rows,
    count(*) FILTER (kind = 'review' AND NOT deleted) AS review_rows,
    count(*) FILTER (deleted) AS rows_removed
FROM all_rows
GROUP BY ALL
