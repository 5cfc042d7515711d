-- How often each place with a state and a city occurs under each zip prefix.
SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state,
    lower(trim(geolocation_city, ' ')) AS city, count(*) AS uses
FROM geolocation
WHERE state IS NOT NULL AND city <> ''
GROUP BY ALL
