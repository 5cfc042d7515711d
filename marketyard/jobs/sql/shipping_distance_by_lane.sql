WITH positions AS {{parts/zip_positions}}, shipped AS (
    SELECT seller_state, customer_state, freight_value, 2 * 6371 * asin(sqrt(
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2
    )) AS km
    FROM order_items
    JOIN sellers USING (seller_id)
    JOIN order_headers USING (order_id)
    JOIN customers USING (customer_id)
    LEFT JOIN positions a ON a.zip = seller_zip_code_prefix
    LEFT JOIN positions b ON b.zip = customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS items_count, count(km) AS located_items, avg(km) AS avg_km,
    max(km) AS max_km, coalesce(sum(freight_value), 0)::DECIMAL(22, 2) AS freight_total
FROM shipped
GROUP BY ALL
