-- uses: position_fixes, geo_by_zip, geo_by_city, geo_by_state
WITH cities AS (SELECT zip, city_key, count(*) AS n FROM position_fixes WHERE city_key IS NOT NULL GROUP BY ALL)
SELECT 'zip' AS lookup, zip_code_prefix::VARCHAR AS lookup_key, geolocation_state AS state,
       (SELECT first(city_key ORDER BY n DESC, city_key) FROM cities WHERE zip = zip_code_prefix) AS city,
       geolocation_lat AS lat, geolocation_lng AS lng
FROM geo_by_zip
UNION ALL
SELECT 'city', state || '|' || city, state, city, city_lat, city_lng FROM geo_by_city
UNION ALL
SELECT 'state', state, state, NULL, state_lat, state_lng FROM geo_by_state
