-- uses: feature_table
SELECT median(distance_km) AS distance_km,
       coalesce((SELECT proxy_seller_state FROM feature_table
                 GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1), 'UNK') AS proxy_seller_state,
       coalesce((SELECT distance_band FROM feature_table WHERE distance_band IS NOT NULL
                 GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1), 'UNK') AS distance_band,
       coalesce((SELECT route_pair FROM feature_table
                 GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1), 'UNK') AS route_pair,
       median(seller_state_match::DOUBLE) AS seller_state_match,
       median(customer_lat) AS customer_lat,
       median(customer_lng) AS customer_lng
FROM feature_table
