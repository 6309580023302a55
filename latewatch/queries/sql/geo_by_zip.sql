-- uses: position_fixes
WITH cities AS (SELECT zip, city, count(*) AS n FROM position_fixes WHERE city IS NOT NULL GROUP BY ALL),
     states AS (SELECT zip, state, count(*) AS n FROM position_fixes WHERE state IS NOT NULL GROUP BY ALL)
SELECT zip AS zip_code_prefix,
       avg(lat) AS geolocation_lat,
       avg(lng) AS geolocation_lng,
       (SELECT first(city ORDER BY n DESC, city) FROM cities WHERE cities.zip = f.zip) AS geolocation_city,
       (SELECT first(state ORDER BY n DESC, state) FROM states WHERE states.zip = f.zip) AS geolocation_state,
       count(*) AS observations
FROM position_fixes f
WHERE zip IS NOT NULL
GROUP BY zip
