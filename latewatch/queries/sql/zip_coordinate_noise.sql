-- uses: position_fixes, geo_by_zip
WITH measured AS (
    SELECT zip, lat, lng,
           2 * 6371.0088 * asin(least(1, sqrt(abs(
               pow(sin(radians(geolocation_lat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(geolocation_lat)) * pow(sin(radians(geolocation_lng - lng) / 2), 2)
           )))) AS raw_km,
           CASE WHEN raw_km < 0.000001 THEN 0 ELSE raw_km END AS km
    FROM position_fixes
    JOIN geo_by_zip ON zip = zip_code_prefix
    WHERE lat IS NOT NULL AND lng IS NOT NULL
)
SELECT zip AS zip_code_prefix, count(*) AS fixes, count(DISTINCT (lat, lng)) AS distinct_points,
       median(km) AS median_km, max(km) AS max_km, count(*) FILTER (km > 50) AS far_fixes
FROM measured
GROUP BY zip
