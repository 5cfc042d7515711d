WITH forms(table_name, fields, integer_at, amount_at, time_at, required_at, key_at) AS (
    VALUES ('customers', 5, [3], [], [], [1, 2], [1]),
        ('order_headers', 8, [], [], [4, 5, 6, 7, 8], [1, 2, 3, 4], [1]),
        ('order_items', 7, [2], [6, 7], [5], [1, 2, 6, 7], [1, 2]),
        ('order_payments', 5, [2, 4], [5], [], [1, 2, 3, 5], [1, 2]),
        ('order_reviews', 7, [3], [], [6, 7], [1, 2, 3], [1, 2])
), alone AS MATERIALIZED (
    SELECT *, [if(i IN integer_at, integers[i]::VARCHAR, texts[i]) FOR i IN key_at] AS row_key,
        CASE
            WHEN width <> fields THEN 'malformed'
            WHEN list_count([texts[i] FOR i IN integer_at || amount_at || time_at])
                > list_count([integers[i] FOR i IN integer_at]) + list_count([amounts[i] FOR i IN amount_at])
                    + list_count([times[i] FOR i IN time_at]) THEN 'type'
            WHEN list_count([texts[i] FOR i IN required_at]) < len(required_at) THEN 'missing'
            WHEN CASE table_name
                WHEN 'customers' THEN length(texts[5]) > 2
                WHEN 'order_items' THEN amounts[6] < 0 OR amounts[7] < 0
                WHEN 'order_payments' THEN integers[4] < 0 OR amounts[5] < 0
                WHEN 'order_reviews' THEN integers[3] NOT BETWEEN 1 AND 5
            END THEN 'invalid'
        END AS fault
    FROM {{parts/csv_fields}} JOIN forms USING (table_name)
), all_customers AS (
    SELECT customer_id FROM customers UNION SELECT texts[1] FROM alone WHERE table_name = 'customers' AND fault IS NULL
), all_orders AS (
    SELECT order_id FROM order_headers
    UNION SELECT texts[1] FROM alone WHERE table_name = 'order_headers' AND fault IS NULL AND texts[2] IN (FROM all_customers)
), judged AS (
    SELECT * REPLACE (coalesce(fault, if(CASE table_name
        WHEN 'order_headers' THEN texts[2] NOT IN (FROM all_customers)
        WHEN 'order_items' THEN texts[1] NOT IN (FROM all_orders)
            OR texts[3] NOT IN (SELECT product_id FROM products) OR texts[4] NOT IN (SELECT seller_id FROM sellers)
        WHEN 'order_payments' THEN texts[1] NOT IN (FROM all_orders)
        WHEN 'order_reviews' THEN texts[2] NOT IN (FROM all_orders)
    END, 'orphan', NULL)) AS fault)
    FROM alone
), given AS (
    SELECT 'customers' AS table_name, [customer_id] AS row_key, 'updated' AS action FROM customers
    UNION SELECT 'order_headers', [order_id], 'updated' FROM order_headers
    UNION SELECT 'order_items', [order_id, order_item_id::VARCHAR], 'updated' FROM order_items
    UNION SELECT 'order_payments', [order_id, payment_sequential::VARCHAR], 'updated' FROM order_payments
    UNION SELECT 'order_reviews', [review_id, order_id], 'updated' FROM order_reviews
)
SELECT record_id, table_name, coalesce(
    fault,
    if(row_number() OVER (PARTITION BY table_name, row_key, fault ORDER BY received_at DESC, record_id DESC) > 1,
        'superseded', NULL),
    action,
    'inserted'
) AS outcome
FROM judged LEFT JOIN given USING (table_name, row_key)
