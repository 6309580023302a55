-- uses: metrics_by_threshold, tune_threshold
SELECT model_name, feature_set, model_name || ' | ' || feature_set AS experiment,
       row_number() OVER by_merit::INT AS rank,
       threshold AS decision_threshold,
       m.* EXCLUDE (model_name, feature_set, split_name, threshold_pct)
FROM metrics_by_threshold m
JOIN tune_threshold USING (model_name, feature_set, threshold_pct)
WHERE is_best AND split_name = 'test'
WINDOW by_merit AS (ORDER BY m.f1_score DESC, recall DESC, "precision" DESC, model_name, feature_set)
