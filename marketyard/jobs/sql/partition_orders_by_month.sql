SELECT order_id,
    if(year(order_purchase_timestamp) BETWEEN 2016 AND 2018,
        strftime(order_purchase_timestamp, 'orders_%Y_%m'), 'orders_future') AS partition_name,
    order_status, order_purchase_timestamp
FROM order_headers
