SELECT geolocation_zip_code_prefix AS zip,
       CASE WHEN isfinite(geolocation_lat) THEN geolocation_lat END AS lat,
       CASE WHEN isfinite(geolocation_lng) THEN geolocation_lng END AS lng,
       geolocation_city AS city,
       lower(regexp_replace(geolocation_city, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS city_key,
       geolocation_state AS state
FROM geolocation
