-- uses: position_fixes
SELECT state, city_key AS city, avg(lat) AS city_lat, avg(lng) AS city_lng
FROM position_fixes
WHERE state IS NOT NULL AND city_key IS NOT NULL
GROUP BY state, city_key
