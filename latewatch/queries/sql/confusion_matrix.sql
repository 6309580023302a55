-- uses: classification_metrics
SELECT model_name, feature_set, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([true_negative, false_positive, false_negative, true_positive]) AS n
FROM classification_metrics
WHERE split_name = 'test'
