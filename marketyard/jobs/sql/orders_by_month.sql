SELECT row_number() OVER (ORDER BY label NULLS LAST) AS position, coalesce(label, 'NaT') AS purchase_month,
    count(*) AS total_orders
FROM (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS label FROM order_headers)
GROUP BY label
