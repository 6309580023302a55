-- uses: usable_orders, geo_by_zip
-- Brute force: the distance between every two prefixes, and everything that each hot one can reach.
WITH RECURSIVE prefixes AS (
    SELECT zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
           count(*) AS orders, sum(is_delayed)::BIGINT AS late_orders
    FROM usable_orders
    JOIN shop_customers USING (customer_id)
    JOIN geo_by_zip ON zip_code_prefix = customer_zip_code_prefix
    WHERE lat + lng IS NOT NULL
    GROUP BY ALL
), neighbours AS (
    SELECT a.zip_code_prefix, b.zip_code_prefix AS other, b.orders, b.late_orders
    FROM prefixes a, prefixes b
    WHERE 2 * 6371.0088 * asin(least(1, sqrt(abs(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
    )))) <= 50
), areas AS (
    SELECT zip_code_prefix, sum(orders)::BIGINT AS area_orders, sum(late_orders)::BIGINT AS area_late,
           (area_late - area_orders * p) / nullif(sqrt(area_orders * p * (1 - p)), 0) AS z_score
    FROM neighbours, (SELECT sum(late_orders) / sum(orders) AS p FROM prefixes)
    GROUP BY zip_code_prefix, p
), reached(zip_code_prefix, origin) AS (
    SELECT zip_code_prefix, zip_code_prefix FROM areas WHERE z_score >= 3
    UNION
    SELECT other, origin
    FROM reached JOIN neighbours USING (zip_code_prefix) JOIN areas ON areas.zip_code_prefix = other
    WHERE z_score >= 3
), hot AS (
    SELECT zip_code_prefix, min(origin) AS hotspot_id FROM reached GROUP BY ALL
), ranks AS (
    SELECT hotspot_id, row_number() OVER (ORDER BY sum(late_orders) DESC, hotspot_id)::INT AS hotspot_rank
    FROM hot JOIN prefixes USING (zip_code_prefix)
    GROUP BY hotspot_id
)
SELECT zip_code_prefix, orders, late_orders, area_orders, area_late, z_score, hotspot_id, hotspot_rank
FROM prefixes
JOIN areas USING (zip_code_prefix)
LEFT JOIN hot USING (zip_code_prefix)
LEFT JOIN ranks USING (hotspot_id)
