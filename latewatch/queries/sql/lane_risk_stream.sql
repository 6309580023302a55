-- uses: merged_outcomes, nearest_seller, distance_bands
SELECT coalesce(proxy_seller_state, 'UNK') || ' -> ' || customer_state AS shipping_lane,
       coalesce(b.distance_band, 'unknown') AS distance_band,
       count(*) AS orders, 100 * avg(is_delayed) AS delayed_rate, avg(late_days_vs_estimate) AS avg_late_days
FROM merged_outcomes
JOIN nearest_seller USING (customer_id)
LEFT JOIN distance_bands b ON distance_km > above_km AND distance_km <= up_to_km
WHERE last_update_id IS NOT NULL
GROUP BY ALL
