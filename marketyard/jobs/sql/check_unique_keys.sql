SELECT *
FROM (
    SELECT 'item' AS key_name, order_id AS key_first, order_item_id::VARCHAR AS key_second,
        count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM order_items t GROUP BY ALL
    UNION ALL SELECT 'payment', order_id, payment_sequential::VARCHAR, count(*), count(DISTINCT t)
    FROM order_payments t GROUP BY ALL
    UNION ALL SELECT 'review', review_id, order_id, count(*), count(DISTINCT t)
    FROM order_reviews t GROUP BY ALL
    UNION ALL SELECT 'review_id', review_id, NULL, count(*), count(DISTINCT t)
    FROM order_reviews t GROUP BY ALL
)
WHERE row_count > 1
