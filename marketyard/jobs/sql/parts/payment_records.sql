-- Delivered payment records, each judged alone.
SELECT record_id, file_name, line_no, received_at,
    texts[1] AS order_id, integers[2] AS payment_sequential, amounts[5] AS payment_value,
    CASE
        WHEN width <> 5 THEN 'malformed'
        WHEN texts[2] IS NOT NULL AND integers[2] IS NULL OR texts[4] IS NOT NULL AND integers[4] IS NULL
            OR texts[5] IS NOT NULL AND amounts[5] IS NULL THEN 'type'
        WHEN texts[1] IS NULL OR texts[2] IS NULL OR texts[3] IS NULL OR texts[5] IS NULL THEN 'missing'
        WHEN integers[4] < 0 OR amounts[5] < 0 THEN 'negative'
        WHEN texts[1] NOT IN (SELECT o.order_id FROM order_headers o) THEN 'orphan'
    END AS fault
FROM {{parts/csv_fields}}
WHERE table_name = 'order_payments'
