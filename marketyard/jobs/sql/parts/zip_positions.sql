-- Each zip prefix at the median of its distinct points, in radians.
SELECT zip, radians(median(lat::DOUBLE)) AS lat, radians(median(lng::DOUBLE)) AS lng
FROM (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
    FROM geolocation
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
)
GROUP BY zip
