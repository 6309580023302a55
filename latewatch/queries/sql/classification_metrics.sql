-- uses: metrics_by_threshold
SELECT * EXCLUDE (threshold_pct) FROM metrics_by_threshold WHERE threshold_pct = 66
