-- uses: usable_scores, rank_models
SELECT order_id, model_name, feature_set, experiment, rank, is_delayed,
       (probability >= decision_threshold)::INT AS called
FROM usable_scores
JOIN rank_models USING (model_name, feature_set)
WHERE split_name = 'test'
