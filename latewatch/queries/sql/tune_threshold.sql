-- uses: metrics_by_threshold
SELECT model_name, feature_set, threshold_pct, threshold_pct / 100 AS threshold,
       true_positive + false_positive AS predicted_late, f1_score,
       row_number() OVER (PARTITION BY model_name, feature_set ORDER BY f1_score DESC, threshold_pct) = 1 AS is_best
FROM metrics_by_threshold
WHERE split_name = 'validation'
