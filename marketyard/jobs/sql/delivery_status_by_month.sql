SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sales_month, count(*) AS orders_count,
    count(order_delivered_customer_date) AS delivered_count, orders_count - delivered_count AS undelivered_count,
    delivered_count / orders_count AS delivered_share,
    count(*) FILTER ((order_delivered_customer_date IS NULL) <> (order_status IS DISTINCT FROM 'delivered'))
        AS status_mismatches
FROM order_headers
GROUP BY 1
