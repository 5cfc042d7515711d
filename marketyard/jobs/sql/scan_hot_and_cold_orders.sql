SELECT if(order_purchase_timestamp >= TIMESTAMP '2018-12-01', 'hot', 'cold') AS tier,
    date_trunc('month', order_purchase_timestamp)::DATE AS sales_month, order_status,
    count(*) AS orders_count, count(DISTINCT customer_id) AS customers_count
FROM order_headers
GROUP BY ALL
