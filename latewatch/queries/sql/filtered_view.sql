-- uses: feature_table
SELECT order_id, month, day_of_week, distance_km, delay_days, is_delayed
FROM feature_table
WHERE month IN ('Feb', 'Mar', 'Nov', 'Dec') AND is_weekend = 0 AND distance_km BETWEEN 0 AND 1000
