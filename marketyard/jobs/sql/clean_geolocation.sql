WITH points AS (
    SELECT geolocation_zip_code_prefix, lower(trim(geolocation_city, ' ')) AS geolocation_city,
        geolocation_state, geolocation_lat AS lat, geolocation_lng AS lng, count(*) AS copies
    FROM geolocation
    GROUP BY ALL
)
SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state,
    avg(lat) FILTER (lng IS NOT NULL) AS geolocation_lat, avg(lng) FILTER (lat IS NOT NULL) AS geolocation_lng,
    count(lat + lng) AS points_count, sum(copies)::BIGINT AS source_rows
FROM points
GROUP BY ALL
