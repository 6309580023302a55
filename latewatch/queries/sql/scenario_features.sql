-- uses: validate_scenarios, resolve_customer_location, resolve_seller_location, distance_bands
WITH located AS (
    SELECT scenario_id, customer_state, customer_lat, customer_lng,
           c.source AS customer_source, s.source AS seller_source,
           coalesce(seller_state, 'UNK') AS proxy_seller_state,
           2 * 6371.0088 * asin(sqrt(abs(
               pow(sin(radians(seller_lat - customer_lat) / 2), 2)
               + cos(radians(customer_lat)) * cos(radians(seller_lat))
                 * pow(sin(radians(seller_lng - customer_lng) / 2), 2)
           ))) AS distance_km
    FROM resolve_customer_location c JOIN resolve_seller_location s USING (scenario_id)
)
SELECT scenario_id, promised_lead_days, purchase_hour, is_holiday,
       (day_of_week IN ('Saturday', 'Sunday'))::INT AS is_weekend,
       day_of_week, month_name AS month, customer_state, distance_km, proxy_seller_state, distance_band,
       customer_state || '->' || proxy_seller_state AS route_pair,
       (customer_state = proxy_seller_state)::INT AS seller_state_match,
       customer_lat, customer_lng, customer_source, seller_source
FROM validate_scenarios
JOIN located USING (scenario_id)
LEFT JOIN distance_bands ON distance_km > above_km AND distance_km <= up_to_km
WHERE problem IS NULL
