WITH parties AS (
    SELECT [customer_state, lower(trim(customer_city, ' '))] AS place, customer_id, NULL AS seller_id
    FROM customers
    UNION ALL SELECT [seller_state, lower(trim(seller_city, ' '))], NULL, seller_id FROM sellers
), centres AS (
    SELECT place, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM (
        SELECT DISTINCT [geolocation_state, lower(trim(geolocation_city, ' '))] AS place,
            geolocation_lat, geolocation_lng
        FROM geolocation
        WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    )
    GROUP BY ALL
)
SELECT coalesce(place[1], '?') || ':' || coalesce(place[2], '?') AS geo_key,
    place[1] AS state, place[2] AS city,
    {'total_payment_value': coalesce(sum(payment_value), 0)::DECIMAL(22, 2),
        'orders_count': count(DISTINCT order_id)} AS sales_metrics,
    {'customers_count': count(DISTINCT customer_id)} AS customer_metrics,
    {'sellers_count': count(seller_id)} AS seller_metrics,
    {'lat': lat, 'lng': lng} AS centroid,
    TIMESTAMP '2019-04-01' AS updated_at
FROM parties
LEFT JOIN order_headers USING (customer_id)
LEFT JOIN order_payments USING (order_id)
LEFT JOIN centres USING (place)
GROUP BY place, lat, lng
