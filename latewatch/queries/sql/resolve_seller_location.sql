-- uses: checked_requests, support_tables, typical_order
WITH matches AS (
    SELECT scenario_id, 1 AS tier, lookup, state, city, lat, lng
    FROM checked_requests JOIN support_tables ON lookup = 'zip' AND lookup_key = seller_zip::VARCHAR
    UNION ALL
    SELECT scenario_id, 2, lookup, state, seller_city, lat, lng
    FROM checked_requests
    JOIN support_tables ON lookup = 'city' AND state = nullif(seller_state, '') AND city = nullif(city_key, '')
    UNION ALL
    SELECT scenario_id, 3, lookup, state, seller_city, lat, lng
    FROM checked_requests JOIN support_tables ON lookup = 'state' AND state = nullif(seller_state, '')
    UNION ALL
    SELECT scenario_id, 4, 'global', proxy_seller_state, seller_city, customer_lat, customer_lng
    FROM checked_requests, typical_order
)
SELECT scenario_id, state AS seller_state,
       CASE WHEN tier > 1 AND city = '' THEN 'Unknown city' ELSE city END AS seller_city,
       lat AS seller_lat, lng AS seller_lng, lookup AS source
FROM matches
QUALIFY tier = min(tier) OVER (PARTITION BY scenario_id)
