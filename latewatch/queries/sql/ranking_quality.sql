-- uses: usable_scores
WITH levels AS (
    SELECT model_name, feature_set, sum(is_delayed) AS late, sum(1 - is_delayed) AS on_time,
           sum(on_time) OVER (PARTITION BY model_name, feature_set ORDER BY probability) - on_time / 2 AS outscored
    FROM usable_scores
    WHERE split_name = 'test'
    GROUP BY model_name, feature_set, probability
)
SELECT model_name, feature_set, sum(late + on_time)::BIGINT AS orders, sum(late)::BIGINT AS late_orders,
       sum(late * outscored) / nullif(sum(late) * sum(on_time), 0) AS roc_auc
FROM levels
GROUP BY ALL
