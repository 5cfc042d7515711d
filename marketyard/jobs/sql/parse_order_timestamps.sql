SELECT record_id, texts[1] AS order_id, times[4] AS order_purchase_timestamp, times[5] AS order_approved_at,
    times[6] AS order_delivered_carrier_date, times[7] AS order_delivered_customer_date,
    times[8] AS order_estimated_delivery_date,
    (list_count(texts[4:8]) - list_count(times[4:8]))::INTEGER AS unparsed_count
FROM {{parts/csv_fields}}
WHERE table_name = 'order_headers' AND width = 8
