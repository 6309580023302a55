-- uses: held_out_decisions
SELECT e.model_name, e.feature_set, count(*) AS orders,
       count(*) FILTER (e.called = is_delayed AND b.called <> is_delayed) AS newly_right,
       count(*) FILTER (e.called <> is_delayed AND b.called = is_delayed) AS newly_wrong,
       2 * sum(e.called * is_delayed) / greatest(sum(e.called + is_delayed), 1) AS f1_score,
       2 * sum(b.called * is_delayed) / greatest(sum(b.called + is_delayed), 1) AS baseline_f1,
       f1_score - baseline_f1 AS f1_gain
FROM held_out_decisions e
JOIN held_out_decisions b USING (order_id, is_delayed)
WHERE b.experiment = 'Logistic Regression | Without Distance' AND e.experiment <> b.experiment
GROUP BY e.model_name, e.feature_set
