SELECT record_id, texts[1] AS order_id, integers[2] AS order_item_id, texts[3] AS product_id,
    texts[4] AS seller_id, times[5] AS shipping_limit_date, amounts[6] AS price, amounts[7] AS freight_value,
    if(texts[2] IS NOT NULL AND order_item_id IS NULL, ['order_item_id'], [])
        || if(texts[5] IS NOT NULL AND shipping_limit_date IS NULL, ['shipping_limit_date'], [])
        || if(texts[6] IS NOT NULL AND price IS NULL, ['price'], [])
        || if(texts[7] IS NOT NULL AND freight_value IS NULL, ['freight_value'], []) AS bad_columns,
    TIMESTAMP '2019-04-01' AS created_at, TIMESTAMP '2019-04-01' AS updated_at
FROM {{parts/csv_fields}}
WHERE table_name = 'order_items' AND width = 7
