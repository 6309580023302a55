-- uses: merge_order_updates, merged_outcomes, nearest_seller, distance_bands
WITH typical AS (
    SELECT median(distance_km)
    FROM merge_order_updates JOIN nearest_seller USING (customer_id)
    WHERE order_status = 'delivered'
), days_off AS (
    SELECT holiday_date FROM holiday_calendar WHERE holiday_state IS NULL
), routed AS (
    SELECT order_id, customer_id, delay_days, late_days_vs_estimate, promised_lead_days, is_delayed,
           (order_purchase_timestamp::DATE IN (SELECT * FROM days_off))::INT AS is_holiday,
           coalesce(n.distance_km, (SELECT * FROM typical)) AS distance_km,
           proxy_seller_id,
           customer_state || '->' || coalesce(proxy_seller_state, 'UNK') AS route_pair
    FROM merged_outcomes JOIN nearest_seller n USING (customer_id)
)
SELECT routed.*, distance_band
FROM routed
LEFT JOIN distance_bands ON distance_km > above_km AND distance_km <= up_to_km
