SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date
FROM order_headers
WHERE order_status = 'delivered'
    AND order_purchase_timestamp >= TIMESTAMP '2018-01-01' AND order_purchase_timestamp < TIMESTAMP '2018-04-01'
