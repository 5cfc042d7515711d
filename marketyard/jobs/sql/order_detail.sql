WITH largest AS (
    SELECT order_id
    FROM order_headers JOIN customers USING (customer_id) LEFT JOIN order_items USING (order_id)
    GROUP BY order_id
    ORDER BY count(order_item_id) DESC, order_id
    LIMIT 1
)
SELECT order_id, order_status, order_purchase_timestamp, customer_id, customer_state, order_item_id,
    if(i.product_id IN (SELECT product_id FROM products), i.product_id, NULL) AS product_id,
    if(i.seller_id IN (SELECT seller_id FROM sellers), i.seller_id, NULL) AS seller_id,
    price, freight_value, payment_type, payment_value
FROM largest
JOIN order_headers USING (order_id)
JOIN customers USING (customer_id)
LEFT JOIN order_items i USING (order_id)
LEFT JOIN order_payments USING (order_id)
