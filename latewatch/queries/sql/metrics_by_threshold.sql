-- uses: usable_scores
WITH cells AS (
    SELECT model_name, feature_set, split_name, threshold_pct,
           count(*) FILTER (is_delayed = 0 AND probability < threshold_pct / 100) AS tn,
           count(*) FILTER (is_delayed = 0 AND probability >= threshold_pct / 100) AS fp,
           count(*) FILTER (is_delayed = 1 AND probability < threshold_pct / 100) AS fn,
           count(*) FILTER (is_delayed = 1 AND probability >= threshold_pct / 100) AS tp,
           avg(probability) AS mean_score
    FROM (SELECT *, unnest(range(10, 81, 2))::INT AS threshold_pct FROM usable_scores)
    GROUP BY ALL
)
SELECT model_name, feature_set, split_name, threshold_pct,
       (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
       tn AS true_negative, fp AS false_positive, fn AS false_negative, tp AS true_positive,
       mean_score AS avg_predicted_delay_probability
FROM cells
