-- uses: model_inputs, chronological_split
SELECT order_id, split,
       unnest(['promised_lead_days', 'purchase_hour', 'is_holiday', 'is_weekend',
               'distance_km', 'seller_state_match', 'customer_lat', 'customer_lng']) AS feature,
       unnest([promised_lead_days, purchase_hour, is_holiday, is_weekend,
               distance_km, seller_state_match, customer_lat, customer_lng]) AS value
FROM model_inputs
JOIN chronological_split USING (order_id)
