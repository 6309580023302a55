-- uses: usable_scores
WITH placed AS (
    SELECT *, row_number() OVER (experiment ORDER BY probability DESC, order_id) AS i, count(*) OVER experiment AS n
    FROM usable_scores
    WHERE split_name = 'test'
    WINDOW experiment AS (PARTITION BY model_name, feature_set)
), deciles AS (
    SELECT model_name, feature_set, ceil(10 * i / n)::INT AS decile, count(*) AS orders,
           sum(is_delayed)::BIGINT AS late_orders, avg(probability) AS avg_probability,
           100 * avg(is_delayed) AS delayed_rate
    FROM placed
    GROUP BY ALL
)
SELECT *, 100 * sum(late_orders) OVER (tenths ORDER BY decile) / nullif(sum(late_orders) OVER tenths, 0) AS captured_pct
FROM deciles
WINDOW tenths AS (PARTITION BY model_name, feature_set)
