WITH positions AS {{parts/zip_positions}}, origins AS (
    SELECT zip, lat, lng, count(*) AS customers_count
    FROM customers JOIN positions ON zip = customer_zip_code_prefix
    GROUP BY ALL
), measured AS (
    SELECT a.zip, customers_count, 2 * 6371 * asin(sqrt(
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2
    )) AS km
    FROM origins a
    LEFT JOIN (SELECT lat, lng FROM sellers JOIN positions ON zip = seller_zip_code_prefix) b
        ON sin(b.lat) BETWEEN sin(a.lat) - 51 / 6371 AND sin(a.lat) + 51 / 6371
)
SELECT zip AS zip_code_prefix, customers_count, count(*) FILTER (km <= 50) AS sellers_nearby,
    min(km) FILTER (km <= 50) AS nearest_km
FROM measured
GROUP BY ALL
