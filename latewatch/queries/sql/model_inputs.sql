-- uses: feature_table
SELECT order_id, is_delayed, promised_lead_days, purchase_hour, is_holiday, is_weekend, day_of_week, month,
       customer_state, distance_km, proxy_seller_state, distance_band, route_pair, seller_state_match,
       customer_lat, customer_lng
FROM feature_table
