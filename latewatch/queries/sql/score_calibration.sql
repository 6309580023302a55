-- uses: usable_scores
SELECT model_name, feature_set, least(floor(probability * 10) + 1, 10)::INT AS score_bin, count(*) AS orders,
       100 * avg(probability) AS predicted_rate, 100 * avg(is_delayed) AS delayed_rate
FROM usable_scores
WHERE split_name = 'test'
GROUP BY ALL
