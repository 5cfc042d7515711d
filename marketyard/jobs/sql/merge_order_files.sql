WITH winners AS (
    SELECT texts, times
    FROM {{parts/csv_fields}}
    WHERE table_name = 'order_headers' AND width = 8 AND list_count(texts[1:4]) = 4
        AND list_count(texts[4:8]) = list_count(times[4:8]) AND texts[2] IN (SELECT customer_id FROM customers)
    QUALIFY row_number() OVER (PARTITION BY texts[1] ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT * EXCLUDE (lifecycle), 'kept' AS action, TIMESTAMP '2019-03-01' AS updated_at
FROM order_headers
WHERE order_id NOT IN (SELECT texts[1] FROM winners)
UNION ALL
SELECT texts[1], texts[2], texts[3], times[4], times[5], times[6], times[7], times[8],
    if(texts[1] IN (SELECT order_id FROM order_headers), 'updated', 'inserted'), TIMESTAMP '2019-04-01'
FROM winners
