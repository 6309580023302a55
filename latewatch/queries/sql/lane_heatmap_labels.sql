-- uses: top_lanes, lane_risk, distance_bands
SELECT shipping_lane, distance_band,
       coalesce(printf('%.1f<br>n=%d', delayed_rate, orders), '') AS rate_text,
       coalesce(printf('%.2f<br>n=%d', avg_late_days, orders), '') AS lateness_text,
       coalesce(printf('%d<br>n=%d', orders, orders), '') AS volume_text
FROM (SELECT shipping_lane, unnest((SELECT list(distance_band) FROM distance_bands)) AS distance_band FROM top_lanes)
LEFT JOIN lane_risk USING (shipping_lane, distance_band)
