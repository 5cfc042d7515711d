WITH placed AS (
    SELECT order_purchase_timestamp AS bought,
        'orders_' || if(year(bought) BETWEEN 2016 AND 2018, year(bought)::VARCHAR, 'future') AS old_name,
        'orders_' || if(year(bought) BETWEEN 2016 AND 2019, year(bought)::VARCHAR, 'future') AS new_name
    FROM order_headers
)
SELECT partition_name, (SELECT count(*) FROM placed WHERE old_name = partition_name) AS rows_before,
    count(new_name) AS rows_after, min(bought) AS first_purchase, max(bought) AS last_purchase
FROM unnest(
    ['orders_2016', 'orders_2017', 'orders_2018', 'orders_2019', 'orders_future']
) names (partition_name)
LEFT JOIN placed ON new_name = partition_name
GROUP BY partition_name
