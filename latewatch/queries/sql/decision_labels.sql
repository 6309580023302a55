SELECT DISTINCT order_id, model_name, feature_set, (p >= 0.66e0)::INT AS prediction,
       CASE prediction WHEN 1 THEN 'Delayed' WHEN 0 THEN 'On time' END AS label,
       CASE WHEN p >= 0.75 OR p <= 0.25 THEN 'High' WHEN p IS NOT NULL THEN 'Medium' END AS confidence
FROM (SELECT *, if(probability BETWEEN 0 AND 1 AND NOT isnan(probability), probability, NULL) AS p FROM score_log)
