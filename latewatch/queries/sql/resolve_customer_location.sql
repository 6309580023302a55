-- uses: checked_requests, geo_by_zip, geo_by_state, feature_table, typical_order
WITH history AS (
    SELECT customer_state AS past_state, median(customer_lat) AS lat, median(customer_lng) AS lng
    FROM feature_table
    GROUP BY ALL
), chosen AS (
    SELECT scenario_id, customer_state,
           CASE WHEN zip_code_prefix IS NOT NULL THEN {'lat': geolocation_lat, 'lng': geolocation_lng, 'tier': 'zip'}
                WHEN past_state IS NOT NULL THEN {'lat': lat, 'lng': lng, 'tier': 'history'}
                WHEN state IS NOT NULL THEN {'lat': state_lat, 'lng': state_lng, 'tier': 'state'}
                ELSE (SELECT {'lat': customer_lat, 'lng': customer_lng, 'tier': 'global'} FROM typical_order)
           END AS place
    FROM checked_requests
    LEFT JOIN geo_by_zip ON zip_code_prefix = customer_zip
    LEFT JOIN history ON past_state = customer_state
    LEFT JOIN geo_by_state ON state = customer_state
)
SELECT scenario_id, customer_state, place.lat AS customer_lat, place.lng AS customer_lng, place.tier AS source
FROM chosen
