-- uses: base_table, order_outcomes, purchase_calendar, distance_bands
SELECT b.*, delay_days, late_days_vs_estimate, is_delayed, day_of_week, month, month_num, purchase_hour, is_weekend,
       promised_lead_days, is_holiday,
       b.customer_state || '->' || proxy_seller_state AS route_pair,
       (b.customer_state = proxy_seller_state)::INT AS seller_state_match,
       distance_band
FROM base_table b
JOIN order_outcomes USING (order_id)
JOIN purchase_calendar USING (order_id)
LEFT JOIN distance_bands ON distance_km > above_km AND distance_km <= up_to_km
